"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two texts link when their sets of shingles are similar enough. Hashes deal the shingles of a set
into parts. Similar sets differ in few shingles, so with more parts than that they have whole parts
in common. Candidates are found by equal parts: these hold several shingles each, so one common
passage or a frequent phrase seldom brings two texts together. The parts with the fewest rare
shingles aren't looked up; there are enough others.

Equal sets are one node from the start, so exact copies cost nothing. Each part first links its
documents to the one with the fewest rare shingles, usually the text that the others were made
from. This joins groups of near copies without comparing all their pairs. Then the pairs that are
still apart are compared, so no link is lost. The result is one row for each document with the
smallest document id it is linked to, directly or not.

Null texts and texts without words have no shingles and link with nothing; a text with fewer
words than a shingle has one shingle, all its words. Rows with equal texts always link. Rows
without an id have the id of an equal text, if there is one, and else link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from brandscope.llm.arrays import (SubstringHashes, chunks, distinct, lower_ascii, mix, take_runs,
                                   text_bytes, words)
from brandscope.llm.bitmaps import bitmap, may_contain, possible_members
from brandscope.session import cut_lineage, release, small_batches

SHINGLE_WORDS = 5
PERCENT = 80
# Share of the parts, beyond those that similar sets must have, that aren't looked up.
SPARE_PARTS = 0.25
# Tokens in at least this share of the documents count as frequent. A text has a bounded number
# of tokens on average, so the frequent ones are bounded however many documents there are.
FREQUENT_SHARE = 1e-3
FREQUENT_LEAST = 20
# Bytes of text hashed at once. Hashing takes many times their size in memory, and a Python worker
# keeps much of what it once took.
HASHED_BYTES = 250_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    data, offsets = text_bytes(column)
    for a, b in chunks(offsets, HASHED_BYTES):
        part, cuts = lower_ascii(data[offsets[a]:offsets[b]]), offsets[a:b + 1] - offsets[a]
        starts, ends, first = words(part, cuts)
        word = SubstringHashes(part).of(starts, ends)
        n = max(0, len(word) - size + 1)
        shingle = np.zeros(n, np.uint64)
        for k in range(size):
            shingle = mix(shingle * np.uint64(3) + word[k:k + n])
        for i in range(b - a):
            count = first[i + 1] - first[i]
            if count >= size:
                yield distinct(shingle[first[i]:first[i + 1] - size + 1])
            else:
                whole = np.full(min(count, 1), count, np.uint64)
                for value in word[first[i]:first[i + 1]]:
                    whole = mix(whole * np.uint64(5) + value)
                yield whole


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of shingles that many documents have. Those seen once in a task are left out of
    the count; frequent ones are seen again and again."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0), size)])
            tokens.sort()
            begins = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]) != 0)
            times = np.diff(begins, append=len(tokens))
            often = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(tokens[begins[often]].view(np.int64)), pa.array(times[often])],
                                             ["token", "times"])

    least = max(FREQUENT_LEAST, FREQUENT_SHARE * docs.count())
    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "token long, times long") \
        .groupBy("token").agg(F.sum("times").alias("times")).where(F.col("times") >= least).toPandas()
    return np.sort(found["token"].to_numpy(np.int64).view(np.uint64))


def band(n: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the band of set sizes that ``n`` is in. Similar sets are in the
    same band or in neighbouring ones."""
    number, most = 0, 100 // percent
    while most < n:
        number, most = number + 1, (most + 1) * 100 // percent
    return number, most


def part_keys(tokens: np.ndarray, rare: np.ndarray, most: int, percent: int) -> tuple[np.ndarray, int]:
    """A hash of each part of a set, those with most ``rare`` tokens first, and how many of them to
    look up. Two similar sets of at most ``most`` tokens share one of these."""
    apart = 2 * most * (100 - percent) // (100 + percent)
    spare = int(np.ceil(SPARE_PARTS * apart))
    n = apart + 1 + spare
    part = (mix(tokens + np.uint64(1)) % np.uint64(n)).astype(np.int64)
    sums = mix(np.arange(n, dtype=np.uint64) + np.uint64(most << 32))
    np.add.at(sums, part, mix(tokens ^ np.uint64(0x5DEECE66D)))
    keys = mix(sums)
    return keys[np.lexsort((keys, -np.bincount(part[rare], minlength=n)))], n - spare


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its number of shingles, how many are rare, a hash of its text, a 128-bit name
    of its set, the band of its size, and its parts as its own band and the next one make them."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch.column("text"), size):
                if not len(tokens):
                    rows.append((0, 0, _name(tokens), 0, tokens, 0, tokens, 0))
                    continue
                at = np.minimum(np.searchsorted(frequent.value, tokens), max(len(frequent.value) - 1, 0))
                rare = frequent.value[at] != tokens if len(frequent.value) else np.ones(len(tokens), bool)
                number, most = band(len(tokens), percent)
                rows.append((len(tokens), int(rare.sum()), _name(tokens), number, *part_keys(tokens, rare, most, percent),
                             *part_keys(tokens, rare, (most + 1) * 100 // percent, percent)))
            counts, rare, names, bands, own, n_own, after, n_after = zip(*rows) if rows else [()] * 8
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                              pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64))) for keys in (own, after)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(c, pa.int64()) for c in (counts, rare)), pa.array(names, pa.string()),
                 *(pa.array(c, pa.int32()) for c in (bands, n_own, n_after)), *lists],
                ["doc_id", "text_hash", "n_shingles", "rare", "name", "band", "n_own", "n_after", "own", "after"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash().alias("text_hash")) \
        .mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, rare long, name string, band int, n_own int, n_after int, "
                          "own array<long>, after array<long>")


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _name(tokens: np.ndarray) -> str:
    """Name of a set of shingles: two independent sums of scrambled hashes, and its size."""
    with np.errstate(over="ignore"):
        return f"{int(tokens.sum(dtype=np.uint64)):x}-{int(mix(tokens ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)):x}-{len(tokens)}"


def _with_sets(docs: DataFrame, wanted: DataFrame, size: int, name: str) -> DataFrame:
    """The rows of ``wanted`` with the whole set of their document, made again from its text,
    in place of ``doc_id`` and ``text_hash``."""
    rest = wanted.drop("doc_id", "text_hash").schema
    columns = [*rest.names, name]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), size)]
            tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                              pa.array(np.concatenate([np.empty(0, np.int64), *sets])))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], tokens], columns)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash().alias("text_hash"))
    return texts.join(wanted, ["doc_id", "text_hash"]).select("text", *rest.names) \
        .mapInArrow(rebuild, StructType([*rest, StructField(name, ArrayType(LongType()))]))


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of an undirected graph reaches: ``node, root``."""
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")))
    before = roots
    while True:
        # Take the smallest root among neighbours, then that root's own root.
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        up = roots.select(F.col("node").alias("at"), F.col("root").alias("further"))
        lower = cut_lineage(lower.join(up, lower["root"] == up["at"], "left")
                            .select("node", "old", F.least("root", "further").alias("root")))
        release(before)
        before, roots = lower, lower.select("node", "root")
        if lower.where("old != root").isEmpty():
            release(both)
            return roots


def link(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id``; similar means that the intersection
    has at least ``percent`` percent of the union."""
    return _linked(docs, size, percent) \
        .select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def _linked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document ``doc_id, text_hash, n_shingles`` and the ``first`` id and text hash of its
    group, which is null if the document has no shingles or its group no id."""
    signatures = _signatures(docs, size, percent)  # counts frequent shingles, best in large batches
    with small_batches(docs.sparkSession):
        return _grouped(docs, signatures, size, percent)


def _grouped(docs: DataFrame, signatures: DataFrame, size: int, percent: int) -> DataFrame:
    """``_linked`` from the documents' signatures."""
    signed = cut_lineage(signatures)
    # Each set gets a number: its name would be most of every row made from its parts.
    groups = cut_lineage(signed.where("n_shingles > 0").groupBy("name", "n_shingles", "rare", "band", "n_own", "n_after").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("least"),
        F.first("own").alias("own"), F.first("after").alias("after"))
        .withColumn("node", F.monotonically_increasing_id()))
    members = cut_lineage(signed.select("doc_id", "text_hash", "n_shingles", "name"))
    release(signed)
    spread = _posts(groups)
    shared = spread.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("rare", "node", "n_shingles")).alias("centre")) \
        .where("n > 1").select("key", F.col("centre.node").alias("a"), F.col("centre.n_shingles").alias("n_a"))
    posts = cut_lineage(spread.join(shared, "key"))
    release(spread)

    # Each set is compared with one text first, the one that most of its parts lead to.
    alike = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    stars = posts.where((F.col("node") != F.col("a")) & alike("n_shingles", "n_a")).groupBy("node", "a").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("node").agg(F.max(F.struct("n", "a")).alias("centre")).select("centre.a", F.col("node").alias("b"))
    edges = _verified(docs, groups, stars, size, percent)
    roots = components(edges)
    placed = cut_lineage(posts.join(roots, "node", "left").select(
        "key", F.struct("node", "n_shingles", "n_parts", "is_own", F.coalesce("root", "node").alias("root")).alias("x")))
    release(posts)
    more = _verified(docs, groups, _apart(placed, percent), size, percent)
    release(placed)
    roots = components(edges.union(more)) if not more.isEmpty() else roots

    named = groups.select("name", "node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("first")), "root").select("name", "first")
    linked = cut_lineage(members.join(named, "name", "left").drop("name"))
    release(groups, members)
    return linked


def _apart(placed: DataFrame, percent: int) -> DataFrame:
    """What the stars leave apart: pairs ``a, b`` of sets in different components that have enough
    looked up parts in common. At least one of a pair has them from its own band. Both look parts up
    in the same order, so similar sets share all but one for each shingle that only one of them has."""
    open_keys = placed.groupBy("key").agg(F.min("x.root").alias("low"), F.max("x.root").alias("high")).where("low != high")
    left = placed.join(open_keys.select("key"), "key")
    return left.join(left.withColumnRenamed("x", "y"), "key").where(
        (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & (F.col("x.is_own") | F.col("y.is_own"))
        & (100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))) \
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                (F.col("x.n_parts") - _most_apart(F.col("x.n_shingles") + F.col("y.n_shingles"), percent)).alias("least")) \
        .groupBy("a", "b", "least").agg(F.count(F.lit(1)).alias("n")).where("n >= least").select("a", "b")


def _most_apart(both: Column, percent: int) -> Column:
    """How many shingles similar sets of ``both`` shingles in all can have that the other lacks."""
    return F.floor(both * (100 - percent) / (100 + percent) + 1e-9)


def _posts(groups: DataFrame) -> DataFrame:
    """A row for each part looked up that several sets may have, with the number of parts looked up
    along with it. Most parts are in one set only: they are counted by themselves and don't take the
    rest of the row along."""
    looked_up = groups.select("node", F.col("n_shingles").cast("int"), F.col("rare").cast("int"),
                              F.slice("own", F.lit(1), F.col("n_own")).alias("own"), F.slice("after", F.lit(1), F.col("n_after")).alias("after"))
    often = looked_up.select(F.explode(F.concat("own", "after")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = groups.sparkSession.sparkContext.broadcast(bitmap(often.select("key")))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in ("own", "after"):
                keys, sizes = batch.column(name).flatten(), batch.column(name).value_lengths().to_numpy()
                kept = np.flatnonzero(may_contain(shared.value, keys.to_numpy().view(np.uint64)))
                rows = batch.select(["node", "n_shingles", "rare"]).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[kept]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.repeat(sizes, sizes)[kept], pa.int32()), pa.array(np.full(len(kept), name == "own")), keys.take(pa.array(kept))],
                    ["node", "n_shingles", "rare", "n_parts", "is_own", "key"])

    return cut_lineage(looked_up.mapInArrow(spread, "node long, n_shingles int, rare int, n_parts int, is_own boolean, key long"))


def _verified(docs: DataFrame, groups: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that have enough parts in common and are similar."""
    pairs = cut_lineage(pairs)
    # Parts are many, so only those of sets in a pair are shuffled.
    met = possible_members(groups.withColumn("hash", F.xxhash64("node")), "hash",
                           pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("hash")))
    side = lambda name: met.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("least").alias(f"least_{name}"),
                                   *(F.col(c).alias(f"{c}_{name}") for c in ("band", "own", "after")))
    # Each shingle that only one of them has spoils one part at most.
    parts = lambda a, b: F.size(F.array_intersect(a, b)) - F.greatest(F.size(a), F.size(b)) \
        + _most_apart(F.col("n_a") + F.col("n_b"), percent) >= 0
    pairs = pairs.join(side("a"), "a").join(side("b"), "b") \
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        .where(F.when(F.col("band_a") == F.col("band_b"), parts("own_a", "own_b"))
               .when(F.col("band_a") < F.col("band_b"), parts("after_a", "own_b")).otherwise(parts("own_a", "after_b")))
    pairs = cut_lineage(pairs.select("a", "b", "n_a", "n_b", "least_a", "least_b"))
    # Few texts are the first of a pair, so mostly one set travels for each pair.
    firsts = _with_sets(docs, pairs.select("least_a.*", "a").distinct(), size, "s").dropDuplicates(["a"])
    seconds = _with_sets(docs, pairs.select("least_b.*", "a", "b", "n_a", "n_b"), size, "t")
    common = F.size(F.array_intersect("s", "t"))
    return cut_lineage(seconds.join(firsts, "a").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the group's smallest id.
    Documents without an id are kept. Different texts may share an id."""
    copies = _linked(docs, SHINGLE_WORDS, PERCENT).where("struct(doc_id, text_hash) != first AND doc_id IS NOT NULL") \
        .select("doc_id", "text_hash").distinct()
    return docs.withColumn("text_hash", _text_hash()).join(copies, ["doc_id", "text_hash"], "left_anti") \
        .select(*docs.columns).dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return link(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), 3, 90)
