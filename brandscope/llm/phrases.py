"""Collocations: phrases of two to four words that occur together more than their parts do.

A phrase can only be frequent if the shorter phrases inside it are. Passes over the texts therefore
narrow down which phrases may be frequent: first words, then pairs of frequent words, then longer
phrases of frequent pairs, each by hashed counts that are never too low. The candidates left are
counted by double-array tries. A task moves the states of all positions of its texts on by one
word at a time and counts the states reached; the tasks' counts are then added up. Tries hold a
bounded number of phrases, so a larger vocabulary takes more tries, not larger ones.

Languages are kept apart, and a null language is ``und``. Phrases don't cross punctuation or line
ends. Null and empty texts have no words, repeated rows count each time, and texts may have any
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.llm.arrays import SubstringHashes, chunks, lower_ascii, mix, text_bytes, words
from brandscope.llm.bitmaps import bitmap, may_contain
from brandscope.session import cut_lineage

LONGEST = 4
LEAST_COUNT = 30
# A phrase goes if a longer one holds it and occurs at least this share of its times.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
TRIE_PHRASES = 500_000
# A task has room to remember 2 ** NAMED_BITS phrases that it has already named.
NAMED_BITS = 22
# One in so many texts is asked for names first.
NAMING_SHARE = 8
# Parts of a language that are cut to the best ``TOP`` before these meet.
PARTS = 64

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAK.copy()
BETWEEN[[0x20, 0x09]] = True


@dataclass(frozen=True)
class Words:
    """The words of a run of texts: bytes, where each word starts and ends, its hash (which also
    depends on the language), how many words follow it in its piece (at most three), the number of
    words in each text, and the texts' language hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    follow: np.ndarray
    sizes: np.ndarray
    langs: np.ndarray

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a phrase of ``size`` words starts, and the phrases' hashes."""
        at = np.flatnonzero(self.follow >= size - 1)
        return at, phrase_key([self.keys[at + k] for k in range(size)])


def phrase_key(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase from those of its words."""
    key = parts[0]
    for part in parts[1:]:
        key = mix(key * np.uint64(3) + part)
    return key


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    """The words of a batch with columns ``lang`` and ``text``, in runs of bounded size, each with
    the number of its first text."""
    data, offsets = text_bytes(batch.column("text"))
    names, cuts = text_bytes(batch.column("lang"))
    langs = mix(SubstringHashes(names).of(cuts[:-1], cuts[1:]) + np.uint64(1))
    for a, b in chunks(offsets):
        part = lower_ascii(data[offsets[a]:offsets[b]])
        starts, ends, first = words(part, offsets[a:b + 1] - offsets[a], BETWEEN)
        sizes = np.diff(first)
        keys = mix(SubstringHashes(part).of(starts, ends) + np.repeat(langs[a:b], sizes))
        piece = np.cumsum(BREAK[part], dtype=np.int32)[starts] + np.repeat(np.arange(b - a), sizes)
        follow = np.zeros(len(starts), np.int8)
        for k in range(1, LONGEST):
            follow[:-k or None] += piece[k:] == piece[:-k]
        yield a, Words(part, starts, ends, keys, follow, sizes, langs[a:b])


def _summed(keys: np.ndarray, times: np.ndarray | None = None) -> pa.RecordBatch:
    """``key, n``: how often each key occurs."""
    order = np.argsort(keys, kind="stable") if times is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    n = np.diff(begins, append=len(keys)) if order is None else \
        np.add.reduceat(times[order], begins) if len(begins) else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys[begins].view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def _possible(found: Words, size: int, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words whose words (for pairs) or pairs may all be frequent."""
    at, key = found.phrases(size)
    step = min(size - 1, 2)
    good = np.zeros(len(found.keys), bool)
    where, parts = found.phrases(step)
    good[where] = may_contain(inner, parts)
    kept = np.logical_and.reduce([good[at + k] for k in range(size - step + 1)])
    return at[kept], key[kept]


def _frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, inner: np.ndarray | None = None) -> DataFrame:
    """``key, n`` of phrases that occur at least ``least`` times. With the words come the languages
    themselves, as phrases without words."""
    shared = None if inner is None else texts.sparkSession.sparkContext.broadcast(inner)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in read_words(batch):
                if shared is None:
                    yield _summed(found.langs, found.sizes)
                    yield _summed(found.keys)
                else:
                    yield _summed(np.concatenate([_possible(found, size, shared.value)[1] for size in sizes]))

    return cut_lineage(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                       .where(F.col("n") >= least))


def _named(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """``key, n, lang, phrase, parts`` of frequent phrases; ``parts`` are the hashes of the words."""
    shared, slot = texts.sparkSession.sparkContext.broadcast(bitmap(frequent.select("key"))), np.uint64(64 - NAMED_BITS)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Which phrases the task has named: each in the slot of its hash, if no other one took that.
        named = np.zeros(2 ** NAMED_BITS, np.uint64)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, found in read_words(batch):
                text = np.repeat(np.arange(len(found.sizes)), found.sizes)
                keys, rows = [found.langs], [(np.arange(len(found.sizes)), np.zeros(len(found.sizes), np.int64), 0)]
                for size in range(1, LONGEST + 1):
                    at, key = found.phrases(size)
                    kept = np.flatnonzero(may_contain(shared.value, key) & (named[key >> slot] != key))
                    keys.append(key[kept])
                    rows.append((text[at[kept]], at[kept], size))
                key, index = np.unique(np.concatenate(keys), return_index=True)
                named[key >> slot] = key
                of, at, size = (np.concatenate(c)[index] for c in zip(*((t, a, np.full(len(a), s)) for t, a, s in rows)))
                raw = found.data.tobytes()
                phrases = [b" ".join(raw[found.starts[p]:found.ends[p]] for p in range(a, a + s)).decode(errors="replace")
                           for a, s in zip(at.tolist(), size.tolist())]
                parts = [found.keys[a:a + s].view(np.int64) for a, s in zip(at.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array([langs[first + t] for t in of.tolist()], pa.string()),
                     pa.array(phrases, pa.string()), pa.array(parts, pa.list_(pa.int64()))], ["key", "lang", "phrase", "parts"])

    found = texts.mapInArrow(name, "key long, lang string, phrase string, parts array<long>").dropDuplicates(["key"])
    return cut_lineage(found.join(frequent, "key"))


class Trie:
    """A double-array trie of word sequences. A state is a slot; the digit d leads from state s to
    slot ``base[s] + d``, if ``check`` there says s. Words have numbers, and a phrase's first word
    has the slot of its number. Each further word is written as two digits, so that all that can
    follow a state lies close together and the slots fill up well."""

    def __init__(self, sequences: np.ndarray, keys: np.ndarray) -> None:
        """``sequences`` has a row of word hashes for each phrase, filled up with zeros; ``keys``
        are the phrases' hashes. A phrase whose beginnings aren't phrases too is left out."""
        order = np.argsort(keys)
        sequences, keys = sequences[order], keys[order]
        self.words = np.unique(sequences[sequences != 0])
        self.radix = int(len(self.words) ** 0.5) + 1
        depth, slots = (sequences != 0).sum(1), np.full(len(keys), -1, np.int64)
        self._end = len(self.words)
        self.base, self.check = np.zeros(self._end + 1, np.int32), np.full(self._end + 1, -1, np.int32)
        for level in range(1, sequences.shape[1] + 1):
            rows = np.flatnonzero(depth == level)
            number = np.searchsorted(self.words, sequences[rows, level - 1])
            if level == 1:
                slots[rows] = number
                continue
            beginning = phrase_key([sequences[rows, k] for k in range(level - 1)])
            row = np.minimum(np.searchsorted(keys, beginning), len(keys) - 1)
            known = (keys[row] == beginning) & (slots[row] >= 0)
            halfway = self._add(slots[row[known]], number[known] // self.radix)
            slots[rows[known]] = self._add(halfway, number[known] % self.radix)
        self.keys = np.zeros(len(self.check), np.uint64)
        self.keys[slots[slots >= 0]] = keys[slots >= 0]

    def _add(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Slots for steps from ``parents`` by ``digits``; equal steps share one. Large families
        come first: in free slots that one of a few tries finds, else behind everything."""
        steps, index = np.unique(parents * self.radix + digits, return_inverse=True)
        parents, digits = steps // self.radix, steps % self.radix
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        rng, low = np.random.default_rng(len(steps)), len(self.words)
        for family in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            own = digits[first[family]:first[family] + sizes[family]]
            self._reserve(self._end + self.radix)
            bases = rng.integers(low, self._end + 1, 32) - own[0]
            fits = (self.check[bases[:, None] + own] < 0).all(1)
            base = bases[np.argmax(fits)] if fits.any() else self._end - own[0]
            self.base[parents[first[family]]] = base
            self.check[base + own] = parents[first[family]]
            self._end = max(self._end, int(base + own[-1]) + 1)
        single = first[sizes == 1]
        self._reserve(self._end + len(single))
        free = np.flatnonzero(self.check[low:-1] < 0)[:len(single)] + low
        self.base[parents[single]] = free - digits[single]
        self.check[free] = parents[single]
        self._end = max(self._end, int(free.max(initial=0)) + 1)
        return (self.base[parents] + digits)[index]

    def _reserve(self, slots: int) -> None:
        """Room for ``slots`` slots and one more that always stays free."""
        if slots >= len(self.check):
            more = slots + 1 - len(self.check) + len(self.check) // 2
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])

    def count(self, found: Words, into: np.ndarray) -> None:
        """Add to ``into`` how often each state is reached from any position of the texts."""
        number = np.minimum(np.searchsorted(self.words, found.keys), len(self.words) - 1)
        known = self.words[number] == found.keys
        digits = np.divmod(number, self.radix)
        at = np.flatnonzero(known)
        state = number[at]
        into += np.bincount(state, minlength=len(into))
        for step in range(1, LONGEST):
            on = found.follow[at] >= step
            at, state = at[on], state[on]
            on = known[at + step]
            at, state = at[on], state[on]
            for digit in digits:
                onward = np.clip(self.base[state] + digit[at + step], 0, len(self.check) - 1)
                on = self.check[onward] == state
                at, state = at[on], onward[on]
            into += np.bincount(state, minlength=len(into))


def _counted(texts: DataFrame, named: DataFrame, phrases: int) -> DataFrame:
    """``key, f``: how often each named phrase occurs. Phrases with the same first word are in the
    same trie, and there are as many tries as keep each near ``TRIE_PHRASES``."""
    tries = -(-phrases // TRIE_PHRASES)
    shard = F.pmod(F.xxhash64(F.element_at("parts", 1)), F.lit(max(1, tries)))
    found = []
    for number in range(tries):
        rows = named.where((F.size("parts") > 0) & (shard == number)).select(
            "key", *(F.coalesce(F.get("parts", F.lit(k)), F.lit(0)).alias(f"w{k}") for k in range(LONGEST))).toArrow()
        if not rows.num_rows:
            continue
        keys, *parts = (column.to_numpy().view(np.uint64) for column in rows.columns)
        shared = texts.sparkSession.sparkContext.broadcast(Trie(np.stack(parts, axis=1), keys))
        del rows, keys, parts

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            into = np.zeros(len(trie.check), np.int64)
            for batch in batches:
                for _, words_found in read_words(batch):
                    trie.count(words_found, into)
            seen = np.flatnonzero(into)
            yield pa.RecordBatch.from_arrays([pa.array(trie.keys[seen].view(np.int64)), pa.array(into[seen])], ["key", "n"])

        found.append(cut_lineage(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("f"))))
        shared.unpersist()
    counts = texts.sparkSession.createDataFrame([], "key long, f long")
    for part in found:
        counts = counts.union(part)
    return counts


def _exact(column: Column) -> Column:
    return column.cast("decimal(19,0)")


def _scored(phrases: DataFrame) -> DataFrame:
    """Candidates with their lowest-scoring cut: ``lang, phrase, words, a, l, r, score``."""
    candidates = phrases.where(F.size("words") > 1)
    cut = candidates.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda words, name: phrases.select("lang", F.col("phrase").alias(words), F.col("f").alias(name))
    cut = cut.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")) \
        .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")) \
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr(f"(CAST({SCORE_SCALE} AS DECIMAL(10,0)) * CAST(a AS DECIMAL(19,0))) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    lowest = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return candidates.select("lang", "phrase", "words", F.col("f").alias("a")).join(lowest, ["lang", "phrase"]) \
        .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _covers(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the count of the most frequent longer phrase around each phrase."""
    inside = F.expr(f"""filter(flatten(transform(sequence(2, {LONGEST - 1}), size ->
        transform(sequence(1, {LONGEST}), at -> IF(at + size - 1 <= size(words) AND size < size(words),
        array_join(slice(words, at, size), ' '), NULL)))), part -> part IS NOT NULL)""")
    return phrases.where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "f") \
        .groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it holds together least, and ``n``
    all words of the language. The score is ``2000000 * a / (l + r)``, rounded down."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    single = _frequent(texts, (1,), least)
    double = _frequent(texts, (2,), least, bitmap(single.select("key")))
    longer = _frequent(texts, tuple(range(3, LONGEST + 1)), least, bitmap(double.select("key")))
    # A few texts name most frequent phrases, so that not every task has to name them all.
    frequent = single.union(double).union(longer)
    common = _named(texts.where(F.pmod(F.xxhash64("text"), F.lit(NAMING_SHARE)) == 0), frequent)
    named = common.union(_named(texts, frequent.join(common, "key", "left_anti")))
    phrases = cut_lineage(named.join(_counted(texts, named, named.count()), "key").where(F.col("f") >= least)
                          .select("lang", "phrase", F.split("phrase", " ").alias("words"), "f"))
    totals = named.where(F.size("parts") == 0).select("lang", "n")
    kept = _scored(phrases).join(_covers(phrases), ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * _exact(F.col("longer")) < COVERED_PERCENT * _exact(F.col("a"))))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Every part of a language gives its best, then the best of these are taken.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
