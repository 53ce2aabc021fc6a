"""Spelling variants, fingerprint groups and collocations against brute force on small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brandscope.llm import bitmaps, phrases, simhash, spelling
from brandscope.llm.overlap import components

STEMS = ["".join(random.Random(i).choices("abcdeéß", k=4 + i % 4)) for i in range(60)]


def misspelt(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcx")
    return rng.choice([word, word, word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(misspelt(rng, rng.choice(STEMS[:int(60 * rng.random() ** 2) + 1])) + rng.choice([" ", " ", " ", "  ", ", ", "\n"])
                   for _ in range(n))


ROWS = [(i, sentence(i, 80), "en" if i % 3 else None) for i in range(60)] + [
    (60, None, "en"), (61, "", None), (62, " ,. \n", "de"), (63, "One two", "de"), (64, sentence(7, 80), "en"),
    (64, sentence(7, 80), "en"), (65, sentence(8, 9000), "fr"), (66, "ab" * 4000, "fr"), (67, "ab" * 4000, "fr"),
    (68, "ab" * 4000 + "b", None), (None, sentence(3, 80), "en")]
# Extra columns named like those the operators make are ignored.
SCHEMA = "doc_id long, text string, lang string, key string, word string, n string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(docs, nothing):
    counts = Counter(w for _, text, _ in ROWS for w in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    got = spelling.group_spellings(spelling.words_of(docs), least_count=2).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(form.values()) and spelling.spelling_variants(nothing).count() == 0


def test_word_tables_are_not_sent_to_every_executor(spark, capsys):
    words = spark.createDataFrame([(w,) for w in ["letter"] * 9 + ["leter"] * 3], "word string")
    spelling.near_words(words.groupBy("word").agg(F.count("word").alias("n"))).explain()
    spelling.group_spellings(words).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 2 and "Broadcast" not in plans


def test_neighbourhood_is_complete_and_without_repeats():
    values = {int(v): chr(97 + i) for i, v in enumerate(spelling._VALUES)}
    for word in ("a", "aab", "abcdabcd", "ééé"):
        symbols = "".join(values[int(v)] for v in spelling.reduced([word])[0])
        letters = "".join(values.values())
        edits = {symbols} | {symbols[:i] + symbols[i + 1:] for i in range(len(symbols))} \
            | {symbols[:i] + c + symbols[i + 1:] for i in range(len(symbols)) for c in letters} \
            | {symbols[:i] + c + symbols[i:] for i in range(len(symbols) + 1) for c in letters}
        _, hashes = spelling.neighbourhood(["zz", word])
        own = hashes[spelling.neighbourhood(["zz", word])[0] == 1]
        assert len(own) == len(set(own.tolist())) == len(edits)


def test_bitmap_has_all_members(spark):
    members = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 5000)
    members[:3] = 0, -1, 2 ** 63 - 1
    found = bitmaps.bitmap(spark.createDataFrame([(int(m),) for m in members], "clash long"))
    assert bitmaps.may_contain(found, members.view(np.uint64)).all()
    others = np.random.default_rng(2).integers(-2 ** 63, 2 ** 63 - 1, 100_000).view(np.uint64)
    assert bitmaps.may_contain(found, others).mean() < 0.001


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values: list[int]) -> list[int]:
    """For each value the smallest one reached by steps of at most three bits."""
    roots = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in roots:
            least = min(roots[b] for b in roots if (a ^ b).bit_count() <= 3)
            changed |= least != roots[a]
            roots[a] = least
    return [roots[v] for v in values]


def test_fingerprint_groups(docs, nothing, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 50)
    for _, text, _ in ROWS:
        whole = simhash.fingerprint((text or "").encode())
        assert whole % 2 ** 64 == brute_fingerprint(text)
    prints = [brute_fingerprint(text) for _, text, _ in ROWS]
    roots = smallest_reachable(prints)
    least = {}
    for (doc_id, _, _), root in zip(ROWS, roots):
        if doc_id is not None:
            least[root] = min(doc_id, least.get(root, doc_id))
    got = [tuple(r) for r in simhash.link(docs).collect()]
    assert Counter(got) == Counter((row[0], f"{p:016x}", least[r]) for row, p, r in zip(ROWS, prints, roots))
    assert simhash.link(nothing).count() == 0


def test_no_link_between_fingerprints_is_lost(spark):
    rng = random.Random(5)
    values = {0, 2 ** 64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << bit
    values = sorted(values)
    signed = lambda v: v - 2 ** 64 if v >= 2 ** 63 else v
    pairs = simhash.near_prints(spark.createDataFrame([(signed(v),) for v in values], "print long"))
    assert all((a ^ b).bit_count() <= 3 for a, b in ((r["a"] % 2 ** 64, r["b"] % 2 ** 64) for r in pairs.collect()))
    groups = {r["node"]: r["root"] for r in components(pairs).collect()}
    expected = smallest_reachable(values)
    for v, e in zip(values, expected):
        for w, f in zip(values, expected):
            same = groups.get(signed(v), signed(v)) == groups.get(signed(w), signed(w))
            assert same == (e == f)


@pytest.mark.parametrize("trie_phrases, top", [(1_000_000, 2000), (100, 7)])
def test_collocations(docs, nothing, monkeypatch, trie_phrases, top):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    counts, total = {}, Counter()
    for _, text, lang in ROWS:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= 4}
        longer = Counter()
        for p, a in candidates.items():
            for inner in (p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)):
                longer[inner] = max(longer[inner], a)
        rows = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, b" ".join(p), l, r))
        expected += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    got = [tuple(r) for r in phrases.collocations(docs, least=4, top=top).collect()]
    assert sorted(got) == sorted(expected) and len(expected) > 10
    assert phrases.collocations(nothing).count() == 0
