"""Infilling examples against a plain version, on small rows made up for these tests."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castgraph.llm import fill_in_middle as fim

TEXTS = ["", None, "one line", "a\nb\n\nc", "\n", "\n\n\nx", "ends with <\n<S\nM>\n", "has a <P> marker\nand more", "é\n漢字🎉\n" * 40,
         "x" * 50_000 + "\n" + "short\n" * 3_000, *(f"line {i}\nsecond\nthird {i}\nfourth" for i in range(30))]
SCHEMA = "doc_id bigint, text string, n string, output string"


def plain_version(doc_id, text, seed=7, rate=100, spm_share=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or h[2] % 100 >= rate or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_share:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("settings_", [{}, {"seed": 3, "rate": 40, "spm_share": 10}])
def test_examples_equal_the_plain_version_and_restore(spark, settings_):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(None, "no\nid", None, None), (3, TEXTS[3], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = docs.withColumn("example", fim.fill_in_middle(F.col("doc_id"), F.col("text"), **settings_))
    got = cut.select("doc_id", "text", "example.*", fim.restored(F.col("example.form"), F.col("example.output")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text, **settings_)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_examples(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert docs.select(fim.fill_in_middle(F.col("doc_id"), F.col("text"))).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 5_000), max_size=80), st.integers(0, 120))
def test_the_boundary_index_is_exact(lengths, max_miss):
    ends = [sum(lengths[:i + 1]) for i in range(len(lengths))]
    index = fim.BoundaryIndex(ends, max_miss)
    assert [index[i] for i in range(len(ends) + 1)] == [0, *ends]


def test_even_lines_need_one_segment():
    assert len(fim.BoundaryIndex(list(range(80, 80_001, 80))).first) == 1
