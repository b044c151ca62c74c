"""Text operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from castgraph.llm import (
    decontaminate, encoding, exact_dedup, line_dedup, main_text, passage_dedup, simhash_dedup, substring_dedup,
    token_count, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, hash string, id string"


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 8))) for _ in range(n)) + "."


LONG = sentence(1, 60)
TEXTS = [
    "", None, "Ä short text", "ä short text", "Ä SHORT text", f"{sentence(2, 30)}\nShared boilerplate line\n{LONG}",
    f"{LONG}\n  shared BOILERPLATE line \n{sentence(3, 40)}", "\n\n", "x" * 30_000, f"{sentence(4, 9)} {LONG} {sentence(5, 9)}",
    "a  <|endoftext|> b 漢字 🎉 it's 12 é é", LONG,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, "s", None, "r", "h", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def folded(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups_keep_one_of_equal_texts(docs):
    got = {r.doc_id: r for r in exact_dedup.exact_groups(docs).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, t in enumerate(TEXTS) if folded(t) == folded(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), i == same[0])
        assert got[i].text_sha256 == hashlib.sha256(folded(text).encode()).hexdigest()


def test_equal_hashes_of_different_texts_stay_apart(docs):
    clash = exact_dedup.exact_groups(docs, digest=lambda c: F.lit("00"))
    assert sorted(clash.collect()) == sorted(exact_dedup.exact_groups(docs).collect())


def test_repeated_lines_stay_in_the_first_document(docs):
    got = {r.row.doc_id: r.kept_text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert "Shared boilerplate line" in got[5] and "BOILERPLATE" not in got[6]
    assert got[6] == "\n".join(TEXTS[6].split("\n")[2:]) and got[7] == "\n\n" and got[1] == ""
    assert line_dedup.cleaned_documents(docs).columns == docs.columns


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash_dedup.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a))


def test_near_duplicate_groups_match_all_pairs(spark):
    words = sentence(7, 400).split()
    texts = [" ".join(words[:399 - i % 7] + ["tail"] * (i % 3)) for i in range(40)] + [sentence(i, 50) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [simhash_dedup.fingerprint(t.encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.id: r.component for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == group and len(set(group)) < len(group)


def test_benchmark_passage_is_found_despite_changed_words(spark, docs):
    item = sentence(11, 30).rstrip(".")
    changed = item.split()
    changed[6] = changed[17] = changed[25] = "other"
    rows = [(100, f"{sentence(12, 20)} {' '.join(changed)} {sentence(13, 20)}"), (101, item.upper()), (102, sentence(14, 90))]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id bigint, text string")
    whole = decontaminate.benchmark_overlaps(texts, benchmark)
    assert {(r.doc_id, r.item_id) for r in whole.collect()} == {(100, 7), (101, 7)}
    blocks = decontaminate.benchmark_overlaps(texts, benchmark, block_seeds=10)
    assert sorted(blocks.collect()) == sorted(whole.collect())


def test_short_overlaps_with_changed_words_are_found_like_by_brute_force(spark):
    items = [sentence(2000 + i, 40)[:-1].split() for i in range(300)]
    texts = []
    for i, item in enumerate(items):
        pick = random.Random(i)
        size, changes = pick.choice([(13, 1), (13, 2), (16, 3), (20, 4), (13, 5)])
        at = pick.randrange(41 - size)
        passage = item[at:at + size]
        for place in pick.sample(range(size), changes):
            passage[place] = "changed"
        texts.append(f"{sentence(3000 + i, 15)[:-1]} {' '.join(passage)} {sentence(4000 + i, pick.choice([0, 15]))}"[:-1].split())
    expected = set()
    for i, (text, item) in enumerate(zip(texts, items)):
        for shift in range(-40, len(text)):
            equal = [0 <= j + shift < len(text) and text[j + shift] == word for j, word in enumerate(item)]
            if max(sum(equal[j:j + 13]) for j in range(28)) >= 0.8 * 13:
                expected.add((i, i))
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(documents, benchmark).collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected) and 150 < len(expected) < 300


def brute_force_removal(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        out[i] = (sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("hot", [1, 5000])
def test_repeated_strings_match_brute_force(docs, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT_CONTEXTS", hot)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == brute_force_removal(TEXTS)


def test_copies_of_a_common_line_do_not_become_a_row_per_window(spark):
    line = b"a line that many texts hold ".ljust(120, b".")
    texts = spark.createDataFrame([(i, 7, bytes([65 + i]) * 60 + line) for i in range(5)], "id bigint, begin int, text binary")
    found = substring_dedup._windows_by_hash(texts).collect()
    assert sorted((r.id, r.begin, r.end) for r in found) == [(i, 67, 187) for i in range(1, 5)]


@pytest.mark.parametrize("size", [40, 70, 98, 130])
def test_common_strings_in_different_texts_are_not_compared_window_by_window(spark, monkeypatch, size):
    monkeypatch.setattr(substring_dedup, "HOT_CONTEXTS", 4)
    compared, by_hash = [], substring_dedup._windows_by_hash
    monkeypatch.setattr(substring_dedup, "_windows_by_hash", lambda hot: compared.append(hot) or by_hash(hot))
    common = sentence(7, 40)[:size]
    texts = [sentence(50 + i, 5 + i) + common + sentence(90 + i, 30) for i in range(12)]
    texts += [texts[3][40:], common + texts[5][60:], texts[5][:150] + texts[3][-90:], texts[8] + texts[8][10:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(rows).collect()}
    assert got == brute_force_removal(texts)
    assert all(len(r.text) < 100 + substring_dedup.FEW_WINDOWS for hot in compared for r in hot.collect())


def test_repeated_passages_keep_offsets(docs):
    got = {r.doc_id: r for r in passage_dedup.repeated_passages(docs).collect()}
    assert set(got) == {6, 9, 11} and {r.first_id for r in got.values()} == {5}
    assert TEXTS[9][got[9].begin:got[9].end].strip() == LONG
    kept = {r.id: r.kept for r in passage_dedup.without_passages(docs.select(F.col("doc_id").alias("id"), "text"), "id").collect()}
    assert kept[11] == [] and all(TEXTS[9][p.begin:].startswith(p.text) for p in kept[9])


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    passages = [sentence(1000 + i, 60).rstrip(".") for i in range(20)]
    texts = [f"{sentence(i, 25)[:-1]} {passages[i % 20]} {sentence(500 + i, 25)}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: texts[r.doc_id][r.begin:r.end] for r in passage_dedup.repeated_passages(rows).collect()}
    assert got == {20 + i: p for i, p in enumerate(passages)}


def test_pieces_keep_their_places_whatever_the_spacing():
    texts = [f"  {LONG}\n\n", "", f"A\u00a0b  {LONG.upper()}\t{sentence(21, 9)}\nΟΔΟΣ  x", "one " * 100]
    found = passage_dedup.text_units(texts)
    for number, text in enumerate(texts):
        pieces = found[found["number"] == number]
        assert [w for p in pieces.itertuples() for w in text[p.begin:p.end].split()] == text.split()
        assert [len(text[p.begin:p.end].split()) for p in pieces.itertuples()] == pieces["words"].tolist()
    hashes = [set(found.loc[found["number"] == n, "h1"]) for n in (0, 2)]
    assert len(hashes[0] & hashes[1]) >= len(hashes[0]) - 2


def test_texts_are_cut_once_to_find_repeated_passages(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    rows = spark.createDataFrame([(i, f"{sentence(300 + i, 30)} {LONG}") for i in range(20)], "doc_id bigint, text string")
    assert passage_dedup.repeated_passages(rows.select("doc_id", counted("text").alias("text"))).count() == 19
    assert reads.value == 2 * 20  # once for the pieces, once for the words around the repeated ones


def test_ids_and_counts_equal_the_library(docs):
    rules = encoding.definition()
    library = Tokenizer.from_str(rules)
    for r in encoding.encode(docs, rules).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    rules = encoding.definition(name=token_count.TOKENIZER)
    library, counter = Tokenizer.from_str(rules), token_count.TokenCounter(rules)
    for r in token_count.count_tokens(docs, rules).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids) == counter.count(text, chunk_chars=9)


def test_main_text_leaves_out_everything_around_the_article():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'>"
            "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><main><h1>Title</h1>"
            "<p>One &amp;\n two<p>Three <b>four</b><aside>Related</aside></main><div id=comments><p>First!</p></div>"
            "<footer>(c)</footer>")
    assert main_text.main_text(page) == "Title\n\nOne & two\n\nThree four"
    assert main_text.main_text(None) == main_text.main_text("<p></p>") == ""


def test_main_text_keeps_lists_of_links_within_the_article():
    sources = "".join(f"<li><a href=/{i}>Source {i}</a>" for i in range(5))
    text = "<p>Some words of the article that go on for a while, and then for a while more."
    whole = [text[3:], *(f"Source {i}" for i in range(5)), text[3:]]
    menu = "<div><a href=/>Home page of this site</a></div>" * 6
    assert main_text.main_text(f"<body>{menu}{text}<ul>{sources}</ul>{text}{menu}<div>(c) us</div>").split("\n\n")[-7:] == whole
    assert main_text.main_text(f"{menu}<article>{text}<ul>{sources}</ul>{text}<ul>{sources}</ul></article>{menu}").split("\n\n") \
        == whole + whole[1:6]


def test_main_text_ends_left_out_elements_without_end_tag():
    page = ("<article><p class=ad>Buy <b>this</b><p>One<ul><li class=promo>Buy<ul><li>that</ul><li>Two</ul><ul><li class=ad>Buy</ul>Three"
            "<table><tr><td class=ad>Buy<td>Four<tr class=ad><td>Buy</table><h2 id=related-work>Five</h2>"
            "<section id='search-results'>Six</section><section class=related>More</section></article>")
    assert main_text.main_text(page).split("\n\n") == ["One", "Two", "Three", "Four", "Five", "Six"]


STORY = "<p>" + "Some words of the story that go on for a while. " * 6
COMMENT = "<article class=comment>" + "Someone's long opinion on the story. " * 20 + "</article>"


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><article>{STORY}</article></div>',
    f'<main><div class="post comments-open">{STORY}</div></main>',
    f"<main><article>{STORY}</article><section id=comments>{COMMENT}<article>Me too</article></section></main>",
    f"<main><article>{STORY}<article>First!</article><article>Second!</article></article></main>",
    f"<article>{STORY}</article>{COMMENT}",
    f"<main><article>{STORY}</article><article><a href=/2>Another story</a> in short</article><article>A third</article></main>",
    f"<form id=page><div class=sidebar>About us</div><article></article><main>{STORY}</main></form>",
    f"<div class=siteHeader>Our site</div><article><div>{STORY}</div></div></article><div class='cookie-notice'>Cookies!</div>",
])
def test_main_text_is_the_story_alone_on_common_layouts(page):
    assert main_text.main_text(page) == STORY[3:].strip()


def test_main_text_keeps_paragraphs_whatever_their_ids_are():
    page = f"<article>{STORY}<p id='login-steps'>Log in<p id=search>Search <button>Go</button> now</article>"
    assert main_text.main_text(page).split("\n\n")[1:] == ["Log in", "Search now"]


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stored"))
    docs.write.parquet(f"{base}/documents.parquet")
    return base


def test_line_digests_match_a_plain_version(spark, stored):
    def key(line):
        return folded(line.strip(" \t\n\v\f\r"))

    holders = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    got = {r.doc_id: r for r in line_dedup.boilerplate_lines(spark, stored).collect()}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert got[i].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_fingerprints_match_a_plain_version(spark, stored):
    got = {r.doc_id: r.fingerprint for r in simhash_dedup.near_duplicates(spark, stored).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i] == f"{bits:016x}"


def test_repeated_string_digests_match_brute_force(spark, stored):
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in substring_dedup.repeated_strings(spark, stored).collect()}
    assert got == {i: (n, hashlib.sha256(kept).hexdigest()) for i, (n, kept) in brute_force_removal(TEXTS).items()}


def test_toxicity_on_held_out_documents(spark):
    insults = ["blockhead", "nitwit"]
    rows, labels = [], []
    for i in range(400):
        words = sentence(i, 30).split()
        if i % 4 == 0:
            words[9] = insults[i % 8 // 4]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(900, f"{sentence(9, 9)} n.i.t.w.i.t {sentence(8, 9)}"), (901, None), (902, "")]
    scores = toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                      spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    got = {r.doc_id: r for r in scores.collect()}
    unseen = [i for i in range(400) if got[i].held_out]
    assert sum(got[i].predicted == (i % 4 == 0) for i in unseen) >= 0.95 * len(unseen)
    assert got[900].score > max(got[901].score, got[902].score)


def test_rare_toxic_words_become_landmarks_beside_common_ones(spark):
    # Made-up words: one marks 60 toxic documents, the other only 6.
    marks = ["nitwit"] * 60 + ["zorvik"] * 6 + [""] * 240
    rows = [(f"{sentence(i, 20)} {mark}", int(bool(mark))) for i, mark in enumerate(marks)]
    chosen = toxicity.choose_landmarks(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"nitwit", "zorvik"} <= set(chosen[:-toxicity.COMMON])


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    rules = encoding.definition()
    for result in (
        exact_dedup.exact_groups(none), line_dedup.drop_repeated_lines(none), simhash_dedup.near_duplicate_groups(none),
        decontaminate.benchmark_overlaps(none, benchmark), substring_dedup.remove_repeats(none), encoding.encode(none, rules),
        passage_dedup.repeated_passages(none), toxicity.toxicity_scores(none, labels), token_count.count_tokens(none, rules),
        main_text.extract_main_text(none.select("doc_id", F.col("text").alias("html"))),
    ):
        assert result.count() == 0


def test_pipeline_keeps_document_columns_until_the_last_stage(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "decoded"]
    assert 0 < out.count() < 200
