"""Groups of spelling variants: which words are one letter apart, and which spelling is usual.

Letters are hashed to a few symbols, so a word becomes a short word over a small alphabet. All
words of that alphabet within one edit of it are few enough to write down, and any word one edit
away has one of them as its own reduced word. A join on the hashes of reduced words finds the
candidates; the edit distance of the words themselves decides.

All joins are merge joins: each word has many rows around it, so a table that is small on disk would
be too large to pass through the driver and hold in every executor.

Null and empty texts have no words. Rows count as often as they occur. Long words cost memory in
proportion to their length, and no word is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandscope.llm.arrays import mix
from brandscope.llm.bitmaps import bitmap, may_contain
from brandscope.session import cut_lineage

LETTERS = r"A-Za-zÀ-ÿ"
SYMBOLS = 8
LEAST_LENGTH = 5
LEAST_COUNT = 3
# The usual spelling occurs at least this many times as often as its variant.
RATIO = 2

_VALUES = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the texts, with A to Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.split(F.col("text").cast("string"), f"[^{LETTERS}]+")).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    lower = F.when(ascii_only, F.lower("run")).otherwise(
        F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return runs.where("run != ''").select("doc_id", lower.alias("word"))


def reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' values of all words end to end, each one's place in its word, and the lengths."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return _VALUES[mix(codes) % np.uint64(SYMBOLS)], place, lengths


def neighbourhood(words: list[str], edits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Indices of words, and the hashes of their reduced words and (with ``edits``) of everything
    one insertion, deletion or replacement away from these, each once for a word."""
    values, place, lengths = reduced(words)
    longest = int(lengths.max(initial=0)) + 1
    powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(longest, _BASE)]))
    owner, power = np.repeat(np.arange(len(words)), lengths), powers[place]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power)])
    ends = np.cumsum(lengths)
    whole = sums[ends] - sums[ends - lengths]
    owners, hashes = [np.arange(len(words))], [whole]
    if edits:
        before = sums[:-1] - sums[ends - lengths][owner]
        after = whole[owner] - before
        # Of equal symbols side by side only the first is deleted, and nothing is inserted after its like.
        repeat = np.concatenate([[False], values[1:] == values[:-1]]) & (place > 0)
        owners.append(owner[~repeat])
        hashes.append((before + (after - values * power) * _INVERSE)[~repeat])
        previous = np.where(place > 0, np.concatenate([values[:1], values[:-1]]), np.uint64(0))
        last = values[ends[lengths > 0] - 1]
        for value in _VALUES:
            other = values != value
            owners.append(owner[other])
            hashes.append((whole[owner] + (value - values) * power)[other])
            fresh = previous != value
            owners.append(owner[fresh])
            hashes.append((before + value * power + after * _BASE)[fresh])
            at_end = np.flatnonzero(lengths > 0)[last != value]
            owners.append(at_end)
            hashes.append(whole[at_end] + value * powers[lengths[at_end]])
    return np.concatenate(owners), mix(np.concatenate(hashes))


def _keyed(vocabulary: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``key, word, n``: each word under its reduced word or, where the bitmap of those is given,
    under all words around it that may be one."""
    shared = None if known is None else vocabulary.sparkSession.sparkContext.broadcast(known)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = neighbourhood(batch.column("word").to_pylist(), shared is not None)
            if shared is not None:
                kept = may_contain(shared.value, hashes)
                owner, hashes = np.unique(np.stack([owner[kept].astype(np.uint64), hashes[kept]]), axis=1)
            rows = batch.take(pa.array(owner.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *rows.columns], ["key", "word", "n"])

    return vocabulary.select("word", "n").mapInArrow(key, "key long, word string, n long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all ordered pairs of words exactly one edit apart."""
    own = cut_lineage(_keyed(vocabulary))
    around = _keyed(vocabulary, bitmap(own.select("key")))
    near = own.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return around.join(near.hint("merge"), "key").where((F.col("word") != F.col("near"))
                                          & (F.levenshtein("word", "near", 1) == 1)).drop("key")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that each word with a form leads to. Forms become more
    frequent at every step, so they have an end."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("further")).hint("merge")
        longer = cut_lineage(roots.join(onward, roots["root"] == onward["at"], "left")
                             .select("word", F.coalesce("further", "root").alias("root"), F.col("at").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                    ratio: int = RATIO) -> DataFrame:
    """One row per different ``word`` of at least ``least_length`` letters and ``least_count``
    occurrences: ``form`` is the most frequent word one edit away (the first in code-point order
    of several), if it occurs at least ``ratio`` times as often; ``root`` is where the forms end."""
    vocabulary = cut_lineage(words.where(F.length("word") >= least_length).groupBy("word")
                             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    judged = cut_lineage(vocabulary.join(best.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return judged.join(_roots(judged.where("form IS NOT NULL")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of whole texts."""
    return group_spellings(words_of(docs))
