"""Toxicity scores from a string-kernel support vector machine over sentences."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import ordered_id, packed, read, text_or_empty, unpacked
from castgraph.session import saved

#: At most so many labelled documents and sentences are learned from, chosen by a hash of the id.
TRAIN_DOCS = 8_000
TRAIN_SENTENCES = 60_000
#: At most so many landmark words, COMMON of them taken for being common.
LANDMARKS = 96
COMMON = 16
#: A word is telling if it marks so many toxic documents that no other landmark does, and so many more than chance.
MIN_MARKED = 3
MIN_EXCESS = 1.0
THRESHOLD = 0.3

LETTERS = 32
GAP_WEIGHT = 0.5
MAX_SPAN = 5
SKIP_BITS = MAX_SPAN.bit_length()
#: Places of the second and third letter after the first: all subsequences of three letters within the span.
STEPS = list(combinations(range(1, MAX_SPAN), 2))
PIECE_CHARS = 24
#: A word that comes less close to a landmark than this is not like it at all.
CLOSE = 0.005
CACHED_WORDS = 600_000
WORDS_AT_ONCE = 5_000
SENTENCE_WORDS_AT_ONCE = 50_000

#: Signs that stand for a letter.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
SPELLED = re.compile(r"(?<!\S)\S(?: \S)+(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words; letters written apart (``a b c``) are one word."""
    return SPELLED.sub(lambda m: m[0].replace(" ", ""), text.lower()).split()


def _codes(words: list[str]) -> np.ndarray:
    """Letters as numbers, one row per word: a-z, five classes of other letters, and -1 for the rest."""
    size = max(map(len, words)) + MAX_SPAN
    points = np.array([w.ljust(size, "\0") for w in words], f"<U{size}").view(np.uint32).astype(np.int64).reshape(len(words), size)
    other = np.where(points > 127, 26 + points % 5, -1)
    return np.where((points >= 97) & (points <= 122), points - 97, other)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All three-letter subsequences with gaps: the word's number, the letters, and the summed weight.

    Each skipped character halves the weight, so an inserted character or an
    omitted letter changes a word's subsequences only in part.
    """
    codes = _codes(" ".join(words).translate(LOOKALIKES).split(" "))
    width = codes.shape[1] - MAX_SPAN + 1
    first, keys = codes[:, :width], []
    row = np.arange(len(words))[:, None] * LETTERS ** 3
    for second, third in STEPS:
        a, b = codes[:, second:second + width], codes[:, third:third + width]
        fine = (first >= 0) & (a >= 0) & (b >= 0)
        # the number of skipped characters goes into the lowest digits, so that one plain sort is enough
        keys.append(((row + (first * LETTERS + a) * LETTERS + b)[fine] << SKIP_BITS) + (third - 2))
    found = np.concatenate(keys)
    found.sort()
    found, skipped = found >> SKIP_BITS, found & (1 << SKIP_BITS) - 1
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    weights = np.add.reduceat((GAP_WEIGHT ** np.arange(MAX_SPAN))[skipped], starts) if len(starts) else np.zeros(0)
    return found[starts] // LETTERS ** 3, found[starts] % LETTERS ** 3, weights


class Landmarks:
    """Kernel values between words and a fixed set of landmark words, from 0 to 1."""

    def __init__(self, landmarks: list[str]):
        word, letters, weight = subsequences(landmarks)
        norm = np.sqrt(np.bincount(word, weight ** 2, len(landmarks)))
        # Few landmarks share a subsequence: the table lists them, one stretch per subsequence.
        order = np.argsort(letters, kind="stable")
        self.landmark, self.weight = word[order], (weight / np.maximum(norm[word], 1e-9))[order]
        self.counts = np.bincount(letters, minlength=LETTERS ** 3)
        self.starts = np.cumsum(self.counts) - self.counts
        self.size = len(landmarks)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ends, self.near, self.value = (np.zeros(1, kind) for kind in (np.int64, np.int16, np.float32))

    def kernel(self, words: list[str]) -> np.ndarray:
        word, letters, weight = subsequences(words)
        norm = np.sqrt(np.bincount(word, weight ** 2, len(words)))
        counts = self.counts[letters]
        each = np.repeat(np.arange(len(letters)), counts)
        place = np.arange(len(each)) + np.repeat(self.starts[letters] - np.cumsum(counts) + counts, counts)
        sums = np.bincount(word[each] * self.size + self.landmark[place], weight[each] * self.weight[place], len(words) * self.size)
        alike = sums.reshape(len(words), self.size) / np.maximum(norm, 1e-9)[:, None]
        # To the fourth power, which is a kernel too, so that words alike only in part count less.
        return np.square(np.square(alike))

    def learn(self, new: list[str]) -> None:
        """Note which landmarks new words come close to; long ones take the best of their overlapping pieces."""
        ends, near, value = [self.ends], [self.near], [self.value]
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i:i + WORDS_AT_ONCE]
            pieces = [[w[j:j + PIECE_CHARS] for j in range(0, max(1, len(w) - PIECE_CHARS // 2), PIECE_CHARS // 2)]
                      if len(w) > PIECE_CHARS else [w] for w in some]
            values = self.kernel([p for group in pieces for p in group])
            values = np.maximum.reduceat(values, np.cumsum([0, *map(len, pieces[:-1])]))
            word, landmark = np.nonzero(values >= CLOSE)
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(word, minlength=len(some))))
            near.append(landmark.astype(np.int16))
            value.append(values[word, landmark].astype(np.float32))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ends, self.near, self.value = map(np.concatenate, (ends, near, value))

    def closest(self, words: list[str], begins: list[int]) -> np.ndarray:
        """Per sentence the closest that any of its words comes to each landmark."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        self.learn(list(set(words).difference(self.known)))
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        # entry 0 of near and value is never used, so a word's entries start after the end of the word before
        counts = self.ends[places + 1] - self.ends[places]
        entry = np.arange(1, counts.sum() + 1) + np.repeat(self.ends[places] - np.cumsum(counts) + counts, counts)
        sentence = np.repeat(np.arange(len(begins)), np.diff([*begins, len(words)]))
        best = np.zeros(len(begins) * self.size, np.float32)
        np.maximum.at(best, np.repeat(sentence, counts) * self.size + self.near[entry], self.value[entry])
        return best.reshape(len(begins), self.size)

    def sentences(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The number of the text that each sentence is from, and its closeness to the landmarks, in blocks."""
        words, begins, owners = [], [], []
        for number, text in enumerate(texts):
            every = words_of(text)
            for i in range(0, len(every), SENTENCE_WORDS_AT_ONCE):
                some, at = every[i:i + SENTENCE_WORDS_AT_ONCE], len(words)
                begins += [at, *(at + j for j, w in enumerate(some[:-1], 1) if w[-1] in ".!?")]
                owners += [number] * (len(begins) - len(owners))
                words += some
                if len(words) >= SENTENCE_WORDS_AT_ONCE:
                    yield np.array(owners), self.closest(words, begins)
                    words, begins, owners = [], [], []
        if words:
            yield np.array(owners), self.closest(words, begins)


class Model(NamedTuple):
    """Landmark words, the weights of their kernel values, and the map from margins to probabilities."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def scorer(self):
        """A function that gives each text the margin of its worst sentence."""
        landmarks = Landmarks(self.landmarks)

        def margins(texts: pd.Series) -> np.ndarray:
            worst = np.full(len(texts), -np.inf)
            for owners, values in landmarks.sentences(texts):
                np.maximum.at(worst, owners, values @ self.weights)
            return np.where(np.isinf(worst), 0, worst) + self.bias

        return margins


def telling_words(words: list[str], sets: list[np.ndarray], toxic: np.ndarray, count: int) -> list[str]:
    """The words that tell toxic documents best, chosen one after another.

    ``sets`` has the places in ``toxic`` of the documents that hold each word. A
    document that holds n of the words chosen so far counts 1 / (n + 1), so that
    the marks of a small language, or of a rare kind of toxicity, get their turn.
    """
    owner, places = np.repeat(np.arange(len(words)), list(map(len, sets))), np.concatenate(sets)
    weight, held, telling = np.ones(len(toxic)), np.zeros(len(toxic)), []
    able = np.bincount(owner, toxic[places], len(words)) >= MIN_MARKED
    while len(telling) < count:
        docs = np.bincount(owner, weight[places], len(words))
        marked = np.bincount(owner, (weight * toxic)[places], len(words))
        excess = np.where(able, (marked - docs * np.average(toxic, weights=weight)) / np.sqrt(docs + 1), 0)
        best = int(excess.argmax())
        if excess[best] < MIN_EXCESS:
            break
        telling.append(words[best])
        able[best] = False
        held[sets[best]] += 1
        weight = 1 / (held + 1)
    return telling


def choose_landmarks(train: DataFrame, count: int = LANDMARKS, common: int = COMMON) -> list[str]:
    """The words that tell toxic from other documents, and the most common ones."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,24})"), F.lit(1)))
    train = saved(train.select(F.monotonically_increasing_id().alias("doc"), "toxic", words.alias("words")))
    labels = train.select("doc", "toxic").toPandas().sort_values("doc")
    seen = saved(train.select("doc", "toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("toxic").alias("marked"), F.collect_list("doc").alias("sets")))
    # No word can pass that is not above chance among all documents by so much as one document.
    able = seen.filter((F.col("marked") >= MIN_MARKED) & (F.col("marked") >= F.col("docs") * float(labels["toxic"].mean()) + 1))
    able = able.select("word", "sets").orderBy("word").collect()
    sets = [np.searchsorted(labels["doc"].to_numpy(), r.sets) for r in able]
    telling = telling_words([r.word for r in able], sets, labels["toxic"].to_numpy(), count - common) if able else []
    usual = seen.filter(~F.col("word").isin(telling)).orderBy(F.desc("docs"), "word").limit(common)
    return telling + [r.word for r in usual.select("word").collect()]


def train_model(labelled: DataFrame, train_docs: int = TRAIN_DOCS, train_sentences: int = TRAIN_SENTENCES) -> Model | None:
    """Learn from ``id``, ``text`` and ``toxic`` (0 or 1); None without both labels.

    Sentences take their document's label. Each is described by its closeness
    to the landmark words, turned into Nyström features with the landmarks'
    own kernel matrix, and a linear support vector machine separates them. A
    logistic curve then maps the margin of a document's worst sentence to the
    share of such documents that are labelled toxic.
    """
    train = saved(labelled.filter(F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("id"), "id").limit(train_docs)
                  .repartition(labelled.sparkSession.sparkContext.defaultParallelism, "id"))
    if train.select("toxic").distinct().count() < 2:
        return None
    words = choose_landmarks(train)
    if not words:
        return None
    matrix = Landmarks(words).kernel(words).astype(float)
    size, axes = np.linalg.eigh((matrix + matrix.T) / 2)
    nystroem = axes[:, size > 1e-3] / np.sqrt(size[size > 1e-3])

    def features(batches):
        landmarks = Landmarks(words)
        for batch in batches:
            for owners, values in landmarks.sentences(batch["text"]):
                yield pd.DataFrame({"label": batch["toxic"].to_numpy(float)[owners], "features": list(values @ nystroem)})

    sentences = train.mapInPandas(features, "label double, features array<double>")
    sentences = saved(sentences.orderBy(F.xxhash64("features")).limit(train_sentences)
                      .select("label", array_to_vector("features").alias("features")))
    share = sentences.agg(F.avg("label")).first()[0]
    # Toxic sentences are few, and most of those labelled so are clean: both labels get the same total weight.
    weight = F.when(F.col("label") == 1, (1 - share) / max(share, 1e-6)).otherwise(1.0)
    fitted = LinearSVC(maxIter=40, regParam=1e-4, weightCol="weight").fit(sentences.withColumn("weight", weight))
    model = Model(words, nystroem @ fitted.coefficients.toArray(), fitted.intercept)
    margins = score_rows(train, model, "toxic").select(
        F.col("toxic").cast("double").alias("label"), array_to_vector(F.array("margin")).alias("features"))
    curve = LogisticRegression(regParam=1e-4).fit(saved(margins))
    return model._replace(slope=float(curve.coefficients[0]), shift=float(curve.intercept))


def score_rows(rows: DataFrame, model: Model, *keep: str) -> DataFrame:
    """``keep`` and the ``margin`` of every row's ``text``."""
    def run(batches):
        margins = model.scorer()
        for batch in batches:
            yield batch[list(keep)].assign(margin=margins(batch["text"]))

    kinds = dict(rows.dtypes)
    return rows.select(*keep, "text").mapInPandas(run, ", ".join([*(f"{c} {kinds[c]}" for c in keep), "margin double"]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) per row.

    Only the text decides a score; null counts as empty. Without labels of both
    kinds every score is 0. Repeated rows are scored alike, rows without an id
    are scored too, and an empty table gives no rows.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    known = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .filter(F.col("toxic").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCS)
    model = train_model(texts.join(known, "doc_id").withColumnRenamed("doc_id", "id"))
    if model is None:
        scored = texts.select("doc_id", F.lit(0.0).alias("score"))
    else:
        chance = 1 / (1 + F.exp(-(F.col("margin") * model.slope + model.shift)))
        scored = score_rows(texts, model, "doc_id").select("doc_id", chance.alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic; rows that share an id go together."""
    toxic = toxicity_scores(docs, labels).filter(F.col("predicted") == 1).select(ordered_id("doc_id").alias("id")).distinct()
    rows = packed(docs).withColumn("id", ordered_id("row.doc_id"))
    return unpacked(rows.join(toxic, "id", "left_anti"), docs.columns)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is to be labelled toxic."""
    return toxicity_scores(read(spark, base, "documents"), read(spark, base, "labels"))
