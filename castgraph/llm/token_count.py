"""Token counts from a finite-state transducer compiled from a byte-pair vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.bpe import Vocabulary, byte_letters
from castgraph.llm.corpus import read
from castgraph.llm.encoding import definition

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece never holds white space after another character, so a new piece begins here whatever came before.
BORDER = re.compile(r"(?<=[!-~])(?=[ \t-\r])")
CHUNK_CHARS = 65_536
CACHED_PIECES = 400_000
COMPILED_STATES = 200_000


class Transducer:
    """A deterministic machine that reads the bytes of one piece and emits token counts.

    A state holds what later bytes can depend on: for every token that may
    still be unfinished, its place in the token tree, the last token before it,
    and how many tokens fewer the text had there. These are finitely many.
    Each transition carries the change in the number of tokens. Transitions are
    compiled when first used and dropped when there are too many.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.fits = vocabulary.fits
        self.tree: dict[int, int] = {}
        self.token: dict[int, int] = {}
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        nodes = 1
        self.inner = {0}
        for text, token in vocabulary.ids.items():
            node = 0
            for letter in text:
                self.inner.add(node)
                step = node << 8 | byte_of[letter]
                if step not in self.tree:
                    self.tree[step] = nodes
                    nodes += 1
                node = self.tree[step]
            self.token[node] = token
        self.reset()

    def reset(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.number, self.steps = [start], {start: 0}, [{}]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and by how much the number of tokens changes."""
        last = None
        unfinished = []
        for node, before, count in self.states[state]:
            after = self.tree.get(node << 8 | byte)
            if after is None:
                continue
            token = self.token.get(after)
            if last is None and token is not None and (before < 0 or self.fits(before, token)):
                last = (token, count + 1)
            if after in self.inner:
                unfinished.append((after, before, count))
        token, change = last
        key = (*((node, before, count - change) for node, before, count in unfinished), (0, token, 0))
        number = self.number.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            self.steps.append({})
        self.steps[state][byte] = out = (number, change)
        return out

    def count(self, piece: bytes) -> int:
        if len(self.states) > COMPILED_STATES:
            self.reset()
        state = total = 0
        for byte in piece:
            step = self.steps[state].get(byte) or self.compile(state, byte)
            state = step[0]
            total += step[1]
        return total


class ChunkMap(NamedTuple):
    """What a chunk of text does to the count, whatever comes before and after it.

    ``tokens`` counts what lies between the chunk's first and last border;
    ``head`` and ``tail`` depend on the neighbours. A chunk without a border is
    all ``head``. Joining maps is associative, so they can be combined in any grouping.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Token counts of texts; remembers a bounded number of pieces."""

    def __init__(self, rules: str):
        super().__init__()
        vocabulary = Vocabulary(rules)
        self.transducer = Transducer(vocabulary)
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)))

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = out = self.transducer.count(piece.encode())
        return out

    def span(self, text: str) -> int:
        """Tokens of a text that begins and ends at borders; a special token's text counts as one."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECE.findall(part))) for part in parts)

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = BORDER.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        begin = end = first.start()
        for border in BORDER.finditer(chunk, max(begin, len(chunk) - 1024)):
            end = border.start()
        return ChunkMap(chunk[:begin], self.span(chunk[begin:end]), chunk[end:])

    def join(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if left.tail is None:
            return self._joined(left.head + right.head, right)
        if right.tail is None:
            return ChunkMap(left.head, left.tokens, left.tail + right.head)
        return ChunkMap(left.head, left.tokens + self.span(left.tail + right.head) + right.tokens, right.tail)

    @staticmethod
    def _joined(head: str, right: ChunkMap) -> ChunkMap:
        return ChunkMap(head, right.tokens, right.tail)

    def scan(self, maps: list[ChunkMap]) -> ChunkMap:
        """All maps joined pair by pair, as a parallel prefix scan groups them."""
        while len(maps) > 1:
            maps = [reduce(self.join, maps[i:i + 2]) for i in range(0, len(maps), 2)]
        return maps[0]

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if len(text) <= chunk_chars:
            return self.span(text)
        whole = self.scan([self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)])
        return self.span(whole.head) + whole.tokens + self.span(whole.tail or "")


def count_tokens(docs: DataFrame, rules: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts have no tokens. Repeated rows are counted each, and an
    empty table gives no rows. ``rules`` is the text of the tokenizer file.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(rules)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(t or "") for t in batch["text"]]})

    kind = dict(docs.dtypes)[id_col]
    size = F.coalesce(F.octet_length(f"`{text_col}`"), F.lit(0)).cast("bigint")
    counted = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), size.alias("n_bytes")) \
        .mapInPandas(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a model's window."""
    return count_tokens(read(spark, base, "documents"), definition(name=TOKENIZER))
