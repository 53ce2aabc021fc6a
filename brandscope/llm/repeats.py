"""Passages that occur more than once in a corpus, found with suffix arrays.

A suffix array of a whole corpus doesn't fit one machine, so the strings of ``length`` bytes
that could match are first brought together: each belongs to its anchor, the short substring
in it with the smallest hash. Equal strings have equal anchors, and neighbouring strings
mostly share one, so a text is a few segments, each with all strings of one anchor. Segments
whose anchor occurs once can't match anything. Equal segments are counted, not compared.

The different segments of an anchor are compared in one task through their suffix array, in
which equal strings stand next to each other by position: the previous smaller position in
suffix order is the earlier match (the longest-previous-factor rule), the next one the later.
``keep_first`` removes only what occurred before; otherwise every copy goes.

Texts are UTF-8 bytes, null is empty, and matches never cross texts. Rows that agree in id and
text are copies of each other but can't be told apart, so ``keep_first`` keeps them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.llm.arrays import SubstringHashes, chunks, text_bytes
from brandscope.session import cut_lineage

MATCH_BYTES = 400
ANCHOR_BYTES = 64
# Segments are compared in runs of about this many bytes, whole anchors at a time. Places in a
# run this long fit into 21 bits, which keeps its sorting fast.
BATCH_BYTES = 1_900_000


def _window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes the place of its smallest (leftmost if equal)."""
    n = len(hashes)
    keys = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, ~np.uint64(0))
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[:n - width + 1], ahead[width - 1:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text number, start and end of each segment in a run of texts."""
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    substrings = SubstringHashes(data)
    hashes = substrings.windows(ANCHOR_BYTES)
    anchor = _window_anchors(hashes, length - ANCHOR_BYTES + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    change = (np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0) | ~inside
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(anchor))
    real = inside[first]
    # A run may go on into places too near its text's end; those are runs of their own.
    first, last = first[real], last[real]
    ends = last - 1 + length
    return (hashes[anchor[first]].view(np.int64), substrings.of(first, ends).view(np.int64),
            text[first], first - offsets[text[first]], ends - offsets[text[first]])


def _all_segments(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in chunks(offsets):
                anchor, content, text, start, end = segments(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), batch.column("doc_id").take(pa.array(text + a)),
                     batch.column("key").take(pa.array(text + a)), pa.array(start), pa.array(end)],
                    ["anchor", "content", "doc_id", "key", "start", "end"])

    return docs.mapInArrow(cut, "anchor long, content long, doc_id long, key binary, start long, end long")


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each non-negative value, equal for equal values, from 1."""
    bits = len(values).bit_length()
    rank = np.empty(len(values), np.int64)
    if len(values) and int(values.max()) < 1 << (63 - bits):
        # Sorting the values with their places packed in is much faster than an argsort.
        packed = np.sort(values << bits | np.arange(len(values)))
        order, values = packed & ((1 << bits) - 1), packed >> bits
    else:
        order = np.argsort(values)
        values = values[order]
    rank[order] = np.cumsum(np.diff(values, prepend=-1) != 0)
    return rank


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each place in sorted order; equal bytes, equal rank.

    Places are ranked by 4 bytes, then by twice as many each time with the ranks so far.
    """
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    rank = _dense_ranks(padded[:-4] << 24 | padded[1:-3] << 16 | padded[2:-2] << 8 | padded[3:-1])
    known, bits = 4, len(data).bit_length()
    while known < length:
        step = min(known, length - known)
        rank = _dense_ranks(rank << bits | np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)]))
        known += step
    return rank


def repeated_places(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For places in ascending order, whether the ``length`` bytes there also begin at an
    earlier place, and at a later one."""
    rank = suffix_ranks(data, length)[starts]
    order = np.argsort(rank, kind="stable")
    same = np.diff(rank[order]) == 0
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def _runs(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes covered by strings that start at sorted places, as starts and ends of runs."""
    begins = np.flatnonzero(np.diff(places, prepend=-2 * length) > length)
    return places[begins], places[np.append(begins[1:], len(places)) - 1] + length


def _compare(rows: list[tuple], length: int, keep_first: bool) -> pa.RecordBatch:
    """Runs to remove in each segment, from rows ``anchor, content, copies, data`` in order."""
    sizes = np.array([len(row[3]) for row in rows])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(rows)), sizes - length + 1)
    counts = np.cumsum(sizes - length + 1)
    starts = np.arange(len(owner)) - np.repeat(counts - (sizes - length + 1), sizes - length + 1) + offsets[owner]
    earlier, later = repeated_places(np.frombuffer(b"".join(row[3] for row in rows), np.uint8), starts, length)
    gone = earlier if keep_first else earlier | later
    # Runs of different segments never touch: they lie further apart than one string.
    places = starts[gone] + owner[gone] * 2 * length
    begins, ends = _runs(places, length) if len(places) else (places, places)
    at = np.searchsorted(offsets[1:] + np.arange(len(rows)) * 2 * length, begins, side="right")
    shift = offsets[at] + at * 2 * length
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[i][0] for i in at], pa.int64()), pa.array([rows[i][1] for i in at], pa.int64()),
         pa.array(begins - shift), pa.array(ends - shift)], ["anchor", "content", "from", "to"])


def repeated_runs(docs: DataFrame, length: int = MATCH_BYTES, keep_first: bool = True) -> DataFrame:
    """Runs of bytes to remove: ``key`` (MD5 of the text), ``doc_id``, ``from``, ``to``.
    ``docs`` has ``doc_id, key, text``; runs of a text may overlap."""
    found = cut_lineage(_all_segments(docs, length))
    home = F.min(F.struct("doc_id", "key", "start", "end")).alias("home")
    different = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), home)
    anchors = different.groupBy("anchor").agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("kinds"))
    different = cut_lineage(different.join(anchors.where("all > 1"), "anchor"))

    # The bytes of segments that aren't alone with their anchor.
    compared = different.where("kinds > 1").select("anchor", "content", "home.*")
    data = docs.select("key", F.col("text").cast("binary").alias("bytes")).join(
        compared.groupBy("key").agg(F.collect_set(F.struct("anchor", "content", "start", "end")).alias("parts")), "key") \
        .dropDuplicates(["key"]).select("bytes", F.explode("parts").alias("part")) \
        .select("part.anchor", "part.content", F.expr("substring(bytes, int(part.start + 1), int(part.end - part.start))").alias("data"))
    data = data.join(different.select("anchor", "content", "home"), ["anchor", "content"]) if keep_first \
        else data.withColumn("home", F.lit(0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for anchor, content, part in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size > BATCH_BYTES and anchor != rows[-1][0]:
                    yield _compare(rows, length, keep_first)
                    rows, size = [], 0
                rows.append((anchor, content, 0, part))
                size += len(part)
        if rows:
            yield _compare(rows, length, keep_first)

    partial = data.repartition("anchor").sortWithinPartitions("anchor", "home", "content") \
        .select("anchor", "content", "data") \
        .mapInArrow(compare, "anchor long, content long, from long, to long") \
        .groupBy("anchor", "content").agg(F.collect_list(F.struct("from", "to")).alias("runs"))
    removal = different.select("anchor", "content", "copies", "home").join(partial, ["anchor", "content"], "left") \
        .where("copies > 1 OR runs IS NOT NULL")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), (F.col("end") - F.col("start")).alias("to")))
    first = F.struct("doc_id", "key", "start", "end").eqNullSafe(F.col("home"))
    runs = F.when((F.col("copies") > 1) & ~(first & F.lit(keep_first)), whole).otherwise(F.col("runs"))
    return found.join(removal, ["anchor", "content"]) \
        .select("key", "doc_id", "start", F.explode(runs).alias("run")) \
        .select("key", "doc_id", (F.col("start") + F.col("run.from")).alias("from"), (F.col("start") + F.col("run.to")).alias("to"))


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES, keep_first: bool = True) -> DataFrame:
    """Add ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans`` to every document."""
    docs = docs.withColumn("key", F.unhex(F.md5(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))))
    runs = repeated_runs(docs.select(F.col("doc_id").cast("long"), "key", F.col("text").cast("string")), length, keep_first)
    runs = runs.groupBy("key", "doc_id").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("runs")) \
        .select(F.col("key").alias("run_key"), F.col("doc_id").alias("run_doc"), "runs")

    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), runs.to_pylist()):
            text, parts, done, removed, spans = text or b"", [], 0, 0, 0
            for run in own or ():
                if run["from"] > done or not spans:
                    parts.append(text[done:run["from"]])
                    done, spans = run["from"], spans + 1
                removed += max(0, run["to"] - done)
                done = max(done, run["to"])
            parts.append(text[done:])
            rows.append({"kept": b"".join(parts), "n_removed": removed, "n_spans": spans})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    joined = docs.join(runs, (docs["key"] == runs["run_key"]) & docs["doc_id"].eqNullSafe(runs["run_doc"]), "left")
    return joined.withColumn("cut", cut(F.col("text").cast("binary"), F.col("runs"))) \
        .select(*(docs[c] for c in docs.columns if c != "key"), "cut.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every copy of passages of 400 bytes or more and describe what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, keep_first=False).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
