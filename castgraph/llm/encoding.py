"""Exact byte-pair encoding and decoding by dynamic programming over prefixes."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from castgraph.llm.bpe import END, Vocabulary, byte_letters
from castgraph.llm.corpus import packed, read

TOKENIZER = "word_bpe_49k.json"
CHUNK = re.compile(r"[^ \t-\r]+")
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
CACHED_CHUNKS = 400_000
#: So many rows leave a task at a time, as their tokens take several times the memory of their texts.
ROWS_AT_ONCE = 500


class Encoder(dict):
    """Token ids of every stretch of text without ASCII white space, as little-endian bytes.

    White space always separates words, so a text's ids are those of its
    stretches, one after the other. Frequent stretches are remembered up to a
    fixed number. The tokenizer's own rules normalise and split stretches that
    hold other than ASCII characters.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.vocabulary = Vocabulary(definition)
        rules = Tokenizer.from_str(definition)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.letters = byte_letters()
        self.special = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")")
        self.matches = self.vocabulary.matcher.iter

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = array("I")
        for i, part in enumerate(self.special.split(stretch)):
            if i % 2:
                ids.append(self.vocabulary.special[part])
            else:
                for word in self.words(part):
                    ids.extend(self.word_ids(word))
        self[stretch] = out = ids.tobytes()
        return out

    def words(self, text: str) -> Iterator[str]:
        if text.isascii() and text.isprintable():
            return iter(PLAIN_WORD.findall(text.lower()))
        return (word for word, _ in self.split(self.normalize(text)))

    def word_ids(self, word: str) -> list[int]:
        """The only token sequence whose neighbours all fit.

        Every prefix of a word has one last token: the one that ends there,
        follows a prefix that can be encoded, and fits that prefix's own last
        token. Following these tokens back from the end gives the ids.
        """
        word += END
        lengths, tokens = [0] * (len(word) + 1), [0] * (len(word) + 1)
        known, fits = self.vocabulary.known_pairs, self.vocabulary.fits
        for end, (length, token) in self.matches(word):
            end += 1
            if lengths[end]:
                continue
            if length < end:
                begin = end - length
                if not lengths[begin]:
                    continue
                fit = known.get(tokens[begin] << 20 | token)
                if not (fits(tokens[begin], token) if fit is None else fit):
                    continue
            lengths[end], tokens[end] = length, token
        ids, end = [], len(word)
        while end:
            ids.append(tokens[end])
            end -= lengths[end]
        ids.reverse()
        return ids

    def encode(self, text: str) -> array:
        return array("I", b"".join(map(self.__getitem__, CHUNK.findall(text))))

    def decode(self, ids: array) -> str:
        """The tokens' texts with a space between them: these vocabularies define no other decoding."""
        return " ".join(map(self.vocabulary.text_of.__getitem__, ids))


def definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[str]]]:
    return ((batch, ["" if t is None else t for t in batch["text"]]) for batch in batches)


def encode(docs: DataFrame, rules: str, text_col: str = "text") -> DataFrame:
    """The input rows with ``token_ids`` (array of ints) and ``decoded`` (their text) added.

    A null or empty text has no tokens and decodes to an empty text. Repeated
    rows are encoded alike; an empty table gives no rows. ``rules`` is the text
    of the tokenizer file, which travels with the tasks. Input columns of the
    added names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("token_ids", "decoded")]

    def run(batches):
        encoder = Encoder(rules)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch["row"].iloc[at:at + ROWS_AT_ONCE]
                ids = [encoder.encode(r[text_col] or "") for r in some]
                yield pd.DataFrame({"row": some, "token_ids": [np.array(i, np.int32) for i in ids],
                                    "decoded": [encoder.decode(i) for i in ids]})

    rows = packed(docs.select(*(f"`{c}`" for c in keep)))
    done = rows.mapInPandas(run, f"row {rows.schema['row'].dataType.simpleString()}, token_ids array<int>, decoded string")
    return done.select("row.*", "token_ids", "decoded")


def encoding_digests(docs: DataFrame, rules: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and the hashes of its ids and of the decoded text."""
    def run(batches):
        encoder = Encoder(rules)
        for batch, texts in _texts(batches):
            ids = list(map(encoder.encode, texts))
            yield pd.DataFrame({
                "id": batch["id"], "n_tokens": list(map(len, ids)),
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids],
            })

    kind = dict(docs.dtypes)[id_col]
    return (docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text")
            .mapInPandas(run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document and decode it again; hashes stand for both results."""
    return encoding_digests(read(spark, base, "documents"), definition())
