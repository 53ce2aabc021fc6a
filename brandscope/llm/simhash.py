"""Near duplicates by SimHash: groups of texts whose fingerprints differ in at most three bits.

Fingerprints meet in the middle. Two that differ in three bits both turn into the same number when
one changes two of the bits and the other changes the third. Which of them changes two follows from
their parity, as an odd distance means different parity. Of any three bits two lie in the same half
of the fingerprint, so only pairs of bits within a half have to be tried. Every different
fingerprint thus writes 65 or 1,057 variants, and each variant reached by several fingerprints
links them through one of their number, so that large groups of copies make no pairs among
themselves.

Variants travel as packed numbers in blocks; a block's size doesn't depend on the table's, and
equal fingerprints are one from the start. Null texts and texts without words have the fingerprint
zero and link like others; texts of any length are read piece by piece. Rows without an id take
part, but no group is named after them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brandscope.llm.overlap import components
from brandscope.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 3
PIECE_BYTES = 1_000_000

_ONE = [1 << i for i in range(64)]
# Changes by their number: single bits first, then none, then pairs within a half. The first
# fingerprint at a variant, in this order, is near enough to all others there.
CHANGES = np.array(_ONE + [0] + [_ONE[i] | _ONE[j] for half in (0, 32) for i in range(half, half + 32)
                                 for j in range(i + 1, half + 32)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2 ** 64))
BLOCK_VARIANTS = 500_000
# Fingerprints whose variants are made at once.
SLICE = 4000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, for one piece of the text after the
    other; of the whole sequence where there are fewer words."""
    text, start, carried, any_yet = text.lower(), 0, [], False
    while start < len(text):
        cut = _SPACE.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        words = carried + text[start:end].split()
        start, carried = end, words[max(0, len(words) - size + 1):]
        if len(words) >= size:
            any_yet = True
            shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    if carried and not any_yet:
        yield np.array([xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is in more than half of the shingles' hashes."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or b"", size):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` for every row of ``docs``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(read, "doc_id long, print long")


def _blocks(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All variants of fingerprints, by block: block numbers, where each starts, and the variants
    packed with the number of the change that made them."""
    even = np.bitwise_count(prints) % 2 == 0
    near, far = np.arange(64, dtype=np.uint64), np.arange(64, len(CHANGES), dtype=np.uint64)
    scattered = np.concatenate([(group[:, None] ^ CHANGES[change]).ravel() * _ODD for group, change in ((prints, near), (prints[even], far))])
    change = np.concatenate([np.tile(near, len(prints)), np.tile(far, int(even.sum()))])
    block = (scattered >> np.uint64(64 - bits)).astype(np.uint32)
    order = np.argsort(block, kind="stable")
    numbers, starts = np.unique(block[order], return_index=True)
    return numbers, starts, (scattered << np.uint64(bits) | change)[order]


def _met(number: int, packed: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near fingerprints that meet in a block: the first at a variant with each other."""
    packed = np.sort(packed)
    variant = packed >> np.uint64(bits)
    fresh = np.concatenate([[True], variant[1:] != variant[:-1]])
    centre = np.maximum.accumulate(np.where(fresh, np.arange(len(packed)), 0))
    met = np.flatnonzero(~fresh)
    scattered = variant[met] | np.uint64(number << (64 - bits))
    code = np.uint64((1 << bits) - 1)
    a = scattered * _INVERSE ^ CHANGES[packed[centre[met]] & code]
    b = scattered * _INVERSE ^ CHANGES[packed[met] & code]
    near = np.bitwise_count(a ^ b) <= DISTANCE
    pairs = np.unique(np.stack([a[near], b[near]]), axis=1)
    return pairs[0].view(np.int64), pairs[1].view(np.int64)


def near_prints(prints: DataFrame) -> DataFrame:
    """``a, b``: pairs of the different fingerprints in column ``print`` that differ in at most
    three bits. Not all such pairs, but enough to join every group of them."""
    # At least 11 bits of a variant are known from its block, which leaves room for the change.
    bits = max(11, (prints.count() * len(CHANGES) // BLOCK_VARIANTS).bit_length())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(column), SLICE):
                numbers, starts, packed = _blocks(column[at:at + SLICE], bits)
                offsets = pa.py_buffer(np.append(starts, len(packed)).astype(np.int32) * np.int32(8))
                items = pa.BinaryArray.from_buffers(pa.binary(), len(numbers), [None, offsets, pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), items], ["block", "items"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = None, []

        def pairs() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, _met(number, np.concatenate(parts), bits))], ["a", "b"])

        for batch in batches:
            for block, items in zip(batch.column("block").to_pylist(), batch.column("items")):
                if block != number and parts:
                    yield pairs()
                    parts = []
                number = block
                parts.append(np.frombuffer(items.as_buffer(), np.uint64).copy())
        if parts:
            yield pairs()

    return prints.select("print").mapInArrow(spread, "block long, items binary") \
        .repartition("block").sortWithinPartitions("block").mapInArrow(meet, "a long, b long")


def link(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document ``doc_id, fingerprint`` (hexadecimal) and ``component_id``, the smallest id in
    its group."""
    signed = cut_lineage(fingerprints(docs, size))
    different = cut_lineage(signed.groupBy("print").agg(F.min("doc_id").alias("least")))
    roots = components(near_prints(different)).withColumnRenamed("node", "print")
    named = different.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return signed.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints of their three-word shingles."""
    return link(spark.read.parquet(f"{tables_dir}/documents.parquet"))
