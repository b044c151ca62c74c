"""Fill-in-the-middle examples: a text's middle lines are moved behind what surrounds them."""

from __future__ import annotations

from bisect import bisect_right
from hashlib import sha256
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.corpus import read, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: How many of a hundred texts are rearranged, and how many of those put the suffix first.
RATE = 100
SPM_SHARE = 50
#: A segment may miss a boundary by so many characters; the misses then fit one byte.
MAX_MISS = 120


class BoundaryIndex:
    """Where each of a text's lines ends, as straight segments and small corrections.

    A segment is lengthened as long as one slope keeps every boundary on it
    within ``max_miss`` characters. The place of a boundary is what its segment
    predicts plus the stored miss, which is exact.
    """

    def __init__(self, ends: list[int], max_miss: int = MAX_MISS):
        self.first, self.places, self.slopes = [0], [0], []
        low, high = 0.0, float("inf")
        for rank, end in enumerate(ends, 1):
            run, rise = rank - self.first[-1], end - self.places[-1]
            least, most = max(low, (rise - max_miss) / run), min(high, (rise + max_miss) / run)
            if least > most:
                self._close(low, high)
                self.first.append(rank)
                self.places.append(end)
                least, most = 0.0, float("inf")
            low, high = least, most
        self._close(low, high)
        self.misses = bytes(end - self._predicted(rank) + 128 for rank, end in enumerate([0, *ends]))

    def _close(self, low: float, high: float) -> None:
        self.slopes.append(low if high == float("inf") else (low + high) / 2)

    def _predicted(self, rank: int) -> int:
        i = bisect_right(self.first, rank) - 1
        return self.places[i] + round(self.slopes[i] * (rank - self.first[i]))

    def __getitem__(self, rank: int) -> int:
        """The place in the text after its first ``rank`` lines."""
        return self._predicted(rank) + self.misses[rank] - 128


def line_ends(text: str) -> list[int]:
    r"""The place after every line; a line includes its ``\n``, and only the last may lack one."""
    ends = list(accumulate(len(line) + 1 for line in text.split("\n")))
    return [*ends[:-1], len(text)] if not text.endswith("\n") and text else ends[:-1]


def rearranged(doc_id: int | None, text: str, seed: int, rate: int, spm_share: int) -> tuple:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of one text."""
    ends = line_ends(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    places = BoundaryIndex(ends)
    start, stop = (places[rank] for rank in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < spm_share:
        return len(ends), "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(doc_id: Column, text: Column, seed: int = SEED, rate: int = RATE, spm_share: int = SPM_SHARE) -> Column:
    """Each text with its middle moved to the end: struct<n, form, prefix_chars, middle_chars, output>.

    Texts are cut between lines, at two places drawn from a hash of ``seed``
    and the id, so that a rerun gives the same output. ``form`` tells the order:
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first), or ``plain`` for a
    text left as it is because it is empty, holds one of the markers, or is not
    among the ``rate`` in a hundred. Null texts count as empty. Rows without an
    id are cut too, all at the same draws.
    """
    @F.pandas_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearrange(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearranged(None if pd.isna(i) else i, t, seed, rate, spm_share) for i, t in zip(ids, texts)]
        columns = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return columns.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # ids travel as text: a missing one would turn the others into floating-point numbers
    return rearrange(doc_id.cast("string"), F.coalesce(text, F.lit("")))


def restored(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from the output alone.

    The markers occur in no rearranged text, so each stands in its place only.
    """
    first = F.substr(output, F.lit(len(PREFIX) + 1))
    middle = F.substring_index(output, MIDDLE, -1)
    around = F.substring_index(first, MIDDLE, 1)
    psm = F.concat(F.substring_index(around, SUFFIX, 1), middle, F.substring_index(around, SUFFIX, -1))
    spm = F.concat(F.substring_index(around, PREFIX, -1), middle, F.substring_index(around, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilling_examples(spark: SparkSession, base: str) -> DataFrame:
    """How every document is cut and ordered; hashes stand for the example and the text rebuilt from it."""
    docs = read(spark, base, "documents")
    cut = docs.select("doc_id", fill_in_middle(F.col("doc_id"), text_or_empty("text")).alias("example"))
    return cut.select(
        "doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
        F.sha2("example.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("example.form"), F.col("example.output")), 256).alias("restored_sha256"),
    )
