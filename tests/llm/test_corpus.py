"""The corpus operators on small rows against brute force, round trips and other tools.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tempfile
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brandscope.llm import bpe, layout, mixing, neighbours, overlap, pii, repeats, rules, toxicity, warc

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 5)) for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


DOCS = "doc_id long, text string, source string, extra string"


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, null, empty, very long, repeated and nearly equal texts; ids with a null."""
    base, shared = prose(1, 200), prose(2, 120)
    rows = [(1, base, "a"), (2, base, "b"), (3, base.replace(WORDS[5], "x", 1) + " end", None),
            (4, None, "a"), (5, "", None), (6, "one two", "b"), (7, "One  two", "c"),
            (8, prose(3, 80) + " " + shared, "a"), (9, shared + " " + prose(4, 90), "c"),
            (10, prose(5, 20_000), "a"), (11, "é漢字 <|endoftext|> " + "a" * 900, "b"),
            (12, prose(6, 100), "d"), (12, prose(6, 100), "d")]
    return spark.createDataFrame([(*row, "x") for row in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_repeats_match_brute_force(docs, nothing):
    length, texts = 400, [(r["text"] or "").encode() for r in docs.collect()]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = True
        expected.append((bytes(np.frombuffer(text, np.uint8)[~gone]), int(gone.sum()),
                         int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    got = repeats.remove_repeats(docs, keep_first=False).collect()
    assert sorted((bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in got) == sorted(expected)
    first = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs).collect()}
    assert first[1] == 0 and first[2] == len(texts[1]) and first[8] == 0 and first[9] > 400
    assert repeats.remove_repeats(nothing).count() == 0


def test_mix_reaches_targets_and_repeats_itself(spark, nothing):
    rows = [(i, prose(i, 20 + i % 30), "abcd"[min(3, i % 7)], "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).select("doc_id", "source", "mix.*").toPandas()
    taken = (got["size"] * got["repeats"]).groupby(got["source"]).sum()
    target = got.groupby("source")["target"].first()
    assert (abs(taken - target) <= 60).all()
    assert abs(target.sum() - got["size"].sum()) < 1e-6 * target.sum()
    assert got["repeats"].max() <= 3
    again = mixing.mix(docs.repartition(7)).select("doc_id", "mix.repeats").toPandas()
    assert dict(zip(got["doc_id"], got["repeats"])) == dict(zip(again["doc_id"], again["repeats"]))
    assert mixing.mix(nothing).count() == 0


def test_mix_takes_odd_rows(docs):
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_archives_give_back_every_page(spark):
    marked = "<p>WARC/1.0\r\n\r\n\r\nWARC/1.0\r\n</p>"
    pages = [(1, "http://a/\r\nx", marked), (2, None, None), (3, "u", marked), (None, "u", "é" * 5000), (5, "u", "")]
    folder = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(spark, folder, f"{folder}/warc").collect()}
    size = len(marked)
    assert got[1][0] == got[3][0] == size and got[1][1] == got[3][1]
    assert got[1][2:] == ("response", None) and got[3][2:] == ("revisit", 1)
    assert got[5][2:] == ("revisit", 2) and got[None][0] == 10_000
    for row in spark.read.parquet(f"{folder}/warc/index").collect():
        with open(f"{folder}/warc/archives/{row['archive']}.warc.gz", "rb") as archive:
            archive.seek(row["offset"])
            record = zlib.decompress(archive.read(row["length"]), 31)
        assert record.startswith(b"WARC/1.0") and row["record_id"].encode() in record


def test_long_members_end_in_a_zero_byte():
    record = os.urandom(1 << 24)
    packed = warc.member(record, 1)
    assert packed[-1] == 0 and zlib.decompress(packed, 31) == record


def test_neighbours_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = (draw.standard_normal((2000, 16)) + 2 * draw.standard_normal((20, 16))[np.arange(2000) % 20]).tolist()
    rows = list(enumerate(vectors)) + [(3000, None), (3050, [0.0] * 16), (3100, [math.nan] * 16), (3150, [1.0]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(table, table.where("vec_id % 50 = 0")).toPandas()
    known = neighbours.unit(np.array(vectors))
    scores = known @ known.T
    np.fill_diagonal(scores, -2)
    hits = sum(len(set(np.argsort(-scores[q])[:5]) & set(own["vec_id"])) for q, own in got.groupby("query_id"))
    assert hits >= 0.9 * 5 * 40 and len(got) == 200
    assert np.allclose(got["score"], scores[got["query_id"], got["vec_id"]])
    assert neighbours.search(table.limit(0), table).count() == 0


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_formatted_spans_match_plain_patterns():
    draw = random.Random(0)
    texts = ["".join(draw.choices("a1234.@+- ()é", k=60)) for _ in range(3000)] + ["4111 1111 1111 1111", "1" * 5000]
    for text in texts:
        assert pii.formatted_spans(text) == [(kind, *m.span()) for kind, pattern in FORMATS.items()
                                             for m in re.finditer(pattern, text) if _valid(kind, m[0])]


def test_patterns_reveal_unknown_identifiers(spark, docs, nothing):
    known = [(i, f"{prose(i, 9)} my phone number +1 555 010 {1000 + i} {prose(-i, 9)}") for i in range(40)]
    hidden = (99, "call my phone number ext7731x now, room 12")
    got = {r["doc_id"]: r["spans"] for r in pii.find_spans(spark.createDataFrame([*known, hidden], "doc_id long, text string")).collect()}
    assert [(s["kind"], hidden[1][s["start"]:s["end"]], s["formatted"]) for s in got[99]] == [("phone", "ext7731x", False)]
    assert pii.redacted(docs).count() == docs.count() and pii.find_spans(nothing).count() == 0


def test_random_strings_are_secrets_where_a_pattern_says_so(spark):
    """All tokens are made up."""
    secret = lambda i: f"{random.Random(i).getrandbits(160):040x}"
    rows = [(i, f'{prose(i, 9)} token = "{secret(i)}" {prose(-i, 9)}') for i in range(20)]
    clean = [(100 + i, f"{prose(i, 9)} {secret(-i - 1)} room {i}") for i in range(3)]
    texts = dict([*rows, *clean])
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
           for r in pii.find_spans(spark.createDataFrame([*rows, *clean], "doc_id long, text string")).collect()}
    assert got == {i: [("secret", secret(i))] if i < 100 else [] for i in texts}


def test_patterns_count_at_any_size_and_number(spark):
    """All numbers are made up: many copies of a text full of them, and a pattern with few seeds."""
    known = [(i, f"{prose(i, 9)} my phone number +1 555 010 {1000 + i} {prose(-i, 9)}") for i in range(8)]
    hidden = (99, "call my phone number ext7731x now, room 12")
    table = spark.createDataFrame([*known, hidden], "doc_id long, text string")
    copies = spark.range(1000, 1064).select(F.col("id").alias("doc_id"), F.repeat(F.lit("zig zag +1 555 010 9999 "), 8000).alias("text"))
    for docs, at_once in ((table.union(copies), pii.AT_ONCE), (table, 0)):
        spans = pii.find_spans(docs, at_once=at_once).where("doc_id = 99").first()["spans"]
        assert [(s["kind"], hidden[1][s["start"]:s["end"]]) for s in spans] == [("phone", "ext7731x")]
    cleaned = pii.redacted(table, at_once=0)
    assert cleaned.columns == table.columns and sorted(cleaned.collect()) == sorted(pii.redacted(table).collect())


def test_layout():
    page = """<title>no</title><p>Hi <b>there</b>,&nbsp;you &amp; me<p>Second<br>line<ul><li>one<li>two<ol start=3><li>x</ol></ul>
      <table><tr><th>Name<th>N<tr><td>Long name<td>1</table><div hidden>no</div><script>"</p>"</script>3 < 4"""
    assert layout.visible_text(page).replace("\xa0", " ") == (
        "Hi there, you & me\n\nSecond\nline\n\n* one\n* two\n\n    3. x\n\nName       N\nLong name  1\n\n3 < 4".replace("\n    3.", "\n  3."))
    for broken in ("", "<", "<a \"" * 3000, "<div>" * 3000 + "x", "</p></p>", "<!--"):
        layout.visible_text(broken)


def test_layout_holds_at_any_depth():
    inside = "one<ul><li>two</ul><table><tr><td>a<td>b<tr><td>c<td>d</table>"
    for depth in (0, 160, 400):
        assert layout.visible_text("<div>" * depth + inside) == "one\n\n* two\n\na  b\nc  d"
    deep = layout.visible_text("<ul><li>a" * 3000 + "<p style='display:none'><b>no</b></p><div>b<div>c")
    assert deep.split() == [w for w in deep.split() if w in ("*", "a", "b", "c")] and deep.count("a") == 3000
    assert [line.strip() for line in deep.split("\n")][-2:] == ["b", "c"]


def test_preformatted_text_visibility_and_values():
    for page, text in (
            ("<pre>a<br>b</pre>", "a\nb"), ("x<pre>\n a  b\n  c<div>d</div>e</pre>y", "x\n\n a  b\n  c\nd\ne\n\ny"),
            ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>", "yes"),
            ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>", ""),
            ("<p style='visibility:hidden'><textarea>no</textarea><input value=no><select><option label=no></select></p>a", "a"),
            ("a<input type=submit value='Send &amp; go'>b<input type=hidden value=no><input type=checkbox value=no>", "a Send & go b"),
            ("<table><tr><td colspan=2>ab<td>c<tr><td>ddd<td>e<td>f</table>", "ab      c\nddd  e  f"),
            ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
            ("<table><tr><td colspan=1000>wide text<tr><td>a<td>b</table>", "wide text\na  b")):
        assert layout.visible_text(page) == text, page


def test_content_ends_an_open_head():
    for page in ("<head><title>T</title><p>Text <b>here</b>", "<html><head>\n<meta charset=utf-8><style>p{}</style>\nText <b>here</b>",
                 "<head><script>1</script></br>Text here"):
        assert layout.visible_text(page) == "Text here"
    assert layout.visible_text("<head><noscript><img>no</noscript><template><p>no</template>\n<title>no</title></head>") == ""


def test_tables_with_tags_left_out_keep_every_word():
    rows = "aa  b\nc   d"
    for table, text in (("<td>aa<td>b<tr><td>c<td>d", rows), ("<tbody><th>aa<th>b</tbody><tbody><td>c<td>d", rows),
                        ("<colgroup><col><col><tr><td>aa<td>b<tr><td>c<td>d", rows),
                        ("<colgroup><col><tbody><tr><td>aa<td>b<tr><td>c<td>d", rows),
                        ("<caption>Top<colgroup><col><td>aa<td>b<tr><td>c<td>d", "Top\n" + rows),
                        ("<caption>Top<tr><td>aa<td>b<tr><td>c<td>d", "Top\n" + rows),
                        ("<colgroup>Top<tr><td>aa<td>b<tr><td>c<td>d", "Top\n" + rows)):
        assert layout.visible_text(f"<table>{table}</table>") == text


def test_drawings_formulas_and_selections_show_their_text():
    for page, text in (
            ("a <math><semantics><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>no</annotation></semantics></math>.", "a x= 1 2 ."),
            ("a<svg><title>no</title><desc>no</desc><defs><text>no</text></defs>no<g><text>b</text><text>c<tspan>d</tspan></text></g></svg>e", "a b cd e"),
            ("<svg><defs/><path d='M0 0'/><text><![CDATA[a<b]]></text></svg><svg/>c", "a<b c"),
            ("<svg><foreignObject><p>a</p></foreignObject><path><p>b", "a\n\nb"),
            ("in <select><option>no<option selected>red<option>no</select> or", "in red or"),
            ("in <select><option disabled>no<optgroup label=no><option>red<option>no</select> or", "in red or"),
            ("in <select><option hidden selected>Choose<option>no</select>", "in Choose"),
            ("<select multiple><option>a<option>b</select>c", "a\nb\nc"), ("<select><option>a<select>b", "a b")):
        assert layout.visible_text(page) == text


def test_statistics_and_rules(spark, docs, nothing):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:]))
        places = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(places)

    for row in rules.with_statistics(docs).collect():
        assert (row["stats"]["n_words"], row["stats"]["word_chars"], row["stats"]["n_repeat_words"]) == counts(row["text"] or "")
    texts = [(i, prose(i, 80) if i % 4 else prose(i, 80).replace(" ", "# "), i % 4 and 1) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    learned = rules.learn_from_labels(table, table.select("doc_id", "quality"))
    assert learned and all(r["kept"] == bool(r["quality"]) for r in rules.judge(table, learned).collect())
    assert rules.learn_from_labels(nothing, table.select("doc_id", "quality").limit(0)) == []


def test_rules_cover_every_kind_of_bad_text(spark):
    usual = {"n_words": 200, "word_chars": 1000, "n_symbols": 20, "n_dup_lines": 2, "n_repeat_words": 20,
             "n_lines": 20, "n_upper": 40, "n_marks": 10}
    odd = [(name, factor) for name in ("n_symbols", "n_upper", "n_marks", "n_repeat_words") for factor in (0, 5)]
    long = lambda counts, times: {name: n * times for name, n in counts.items()}
    rows = [(long(usual, 1 + i % 60), True) for i in range(600)]
    rows += [(long(usual | {name: usual[name] * factor}, 1 + i), False) for name, factor in odd for i in range(60)]
    table = spark.createDataFrame(rows, f"stats struct<{','.join(f'{name}:long' for name in usual)}>, good boolean")
    learned = rules.learn(table)
    assert len(learned) == len(odd) and table.where((rules.verdict(learned) == 0) != F.col("good")).isEmpty()


def test_near_copies_match_brute_force(spark, docs, nothing):
    base = prose(7, 150).split()
    rows = [(i, " ".join(w if (i * 7 + k) % 97 else f"q{i}" for k, w in enumerate(base))) for i in range(60)]
    table = spark.createDataFrame(rows + [(100, None), (101, "a b"), (102, "A b")], "doc_id long, text string")
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(148)} for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: r["component_id"] for r in overlap.link(table, 3, 90).collect()}
    assert got == root | {100: 100, 101: 101, 102: 101}
    assert overlap.without_near_copies(docs).columns == docs.columns and overlap.link(nothing).count() == 0


def test_similar_sets_share_a_part_and_a_common_passage_brings_none_together():
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 2 ** 63, n).astype(np.uint64)

    def looked_up(tokens, percent, most):
        keys, n = overlap.part_keys(np.sort(tokens), tokens % np.uint64(3) > 0, most, percent)
        return set(keys[:n].tolist())

    for percent in (80, 90):
        for n in (*range(2, 40), 300, 1000):
            common = draw(n)
            largest = n + n * (100 - percent) // percent       # the most that a similar set can have
            for more in range(0, largest - n + 1, max(1, (largest - n) // 3)):
                one, other = common, np.concatenate([common, draw(more)])
                (low, _), (high, most) = overlap.band(len(one), percent), overlap.band(len(other), percent)
                assert high - low in (0, 1) and looked_up(one, percent, most) & looked_up(other, percent, most)
    # 200 texts of 400 shingles with 40 in common: looking up single ones would compare every pair.
    passage, most = draw(40), overlap.band(400, 90)[1]
    parts = [looked_up(np.concatenate([passage, draw(360)]), 90, most) for _ in range(200)]
    assert sum(len(p) for p in parts) - len(set().union(*parts)) < 20


def test_only_sets_with_enough_parts_in_common_are_compared(spark):
    rng = np.random.default_rng(6)
    draw = lambda n: rng.integers(0, 2 ** 63, n).astype(np.uint64)
    common, most = draw(265), overlap.band(275, 90)[1]
    sets = [np.concatenate([common, draw(10)]), np.concatenate([common, draw(10)]), draw(275)]
    looked_up = [keys[:n].view(np.int64).tolist() for keys, n in
                 (overlap.part_keys(np.sort(s), np.ones(275, bool), most, 90) for s in sets)]
    looked_up[2][0] = looked_up[0][0]  # one part in common, as a shared passage may bring about
    placed = spark.createDataFrame([(key, (i, 275, len(keys), True, i)) for i, keys in enumerate(looked_up) for key in keys],
                                   "key long, x struct<node: long, n_shingles: int, n_parts: int, is_own: boolean, root: long>")
    assert [tuple(pair) for pair in overlap._apart(placed, 90).collect()] == [(0, 1)]


def test_shingling_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(300)) for i in range(2000)])
    tracemalloc.start()
    try:
        assert sum(1 for _ in overlap.shingle_sets(texts, 3)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 3 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_only_the_copy_goes_when_texts_share_an_id(spark):
    copy, other, third = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(1, copy), (5, copy + " end"), (5, other), (7, third), (7, third + " end"), (None, copy)]
    kept = [tuple(r) for r in overlap.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert {(1, copy), (5, other), (None, copy)} <= set(kept) and sum(i == 7 for i, _ in kept) == 1 and len(kept) == 4


def test_tokens_match_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row["ids"] == reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_token_digests_match_the_tokenizers_library(docs, nothing, monkeypatch):
    monkeypatch.setattr(bpe, "RUN_LETTERS", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, expected = Tokenizer.from_file(path), []
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in docs.collect():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        expected.append((row["doc_id"], len(ids), sha(",".join(map(str, ids))), sha(reference.decode(ids, skip_special_tokens=False))))
    assert Counter(tuple(r) for r in bpe.digests(docs, path).collect()) == Counter(expected)
    assert bpe.digests(nothing, path).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, nothing):
    rows = [(i, prose(i, 60) + (" you zorkhead" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 600"))
    scored = toxicity.score(table.where("doc_id >= 600"), model).collect()
    assert sum((r["score"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in scored) >= 290
    assert toxicity.score(docs, model).count() == docs.count()
    assert {r["score"] for r in toxicity.score(docs, toxicity.fit(table.limit(0))).collect()} == {0.0}
