"""WARC archives: writing them, and turning whole-file gzip into one member per record.

Archives that were compressed as one gzip stream can't be read from the middle. The
normaliser inflates such a stream once, writes every record as a gzip member of its own and
keeps a sidecar index with each member's file, offset and length, so that a reader can seek
to any record. Both steps go through Spark's file readers and writers: they work on any
storage, tolerate lost executors, and hold one record at a time, not one archive.

Records with equal payloads are stored once: the one with the smallest id is a ``response``,
the others are ``revisit`` records that name its digest and id.

Null pages have an empty payload. Rows without an id are written without one; they are the
response of their payload only if no row with an id has it. Line breaks in addresses are
percent-encoded, as they would end the header.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.session import shared_dir

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 0
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FIXED_DATE = "2025-01-01T00:00:00Z"

_LENGTH = re.compile(rb"(?im)^Content-Length:\s*([0-9]+)\s*?$")
_RECORD_ID = re.compile(rb"(?im)^WARC-Record-ID:\s*([^\s\0]+)")


def base32(digits: Column) -> Column:
    """A SHA-1 in hexadecimal as 32 upper-case base32 letters: five digits make four letters."""
    groups = [F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(g, 15 - 5 * k).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for k in range(4)))


def with_revisits(pages: DataFrame, least: int = MIN_SHARED_BYTES) -> DataFrame:
    """Columns ``page_id, url, payload, bytes, sha1, refers_to`` (null for responses)."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                         F.octet_length(payload).cast("long").alias("bytes"),
                         F.sha1(payload.cast("binary")).alias("sha1"))
    # Counts per payload are small next to the pages; only payloads that repeat are joined.
    repeated = pages.where(F.col("bytes") >= least).groupBy("sha1") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    refers = F.when((F.col("bytes") >= least) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return pages.join(repeated, "sha1", "left").withColumn("refers_to", refers).drop("first")


def record_text(page: DataFrame) -> DataFrame:
    """One WARC record for each row of ``with_revisits``, without the line breaks at its end."""
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(name + ": "), value, F.lit("\r\n"))).otherwise("")
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    return page.select(F.concat(
        F.lit(VERSION), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(FIXED_DATE)), line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("X-Full-Payload-Length", F.col("bytes").cast("string")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload"))).alias("value"))


def write_streams(pages: DataFrame, folder: str) -> None:
    """Write the pages as archives that are one gzip stream each."""
    record_text(with_revisits(pages)).write.option("lineSep", END).option("compression", "gzip") \
        .option("zlib.compress.level", "BEST_SPEED").text(folder)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and payload of each record, from a stream cut at every ``WARC/1.0`` line.

    A payload may hold such a line itself: pieces are put together again until the record has
    the length that its header states. Damaged records without a length are skipped.
    """
    mark = VERSION.encode()
    pending, needed = b"", 0
    for piece in pieces:
        pending = pending + mark + piece if pending else piece
        if len(pending) < needed:
            continue
        split = pending.find(END.encode())
        length = _LENGTH.search(pending, 0, split + 2) if split >= 0 else None
        if length:
            start = split + len(END)
            needed = start + int(length[1])
            if len(pending) < needed:
                continue
            yield pending[:start], pending[start:needed]
        pending, needed = b"", 0


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All archives of a folder, inflated as streams and cut at every ``WARC/1.0`` line."""
    return spark.read.option("lineSep", VERSION).text(folder) \
        .select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """The records of a task's archives, one archive after the other."""
    pieces = ((file, value) for batch in batches
              for value, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    for _, own in groupby(pieces, key=lambda piece: piece[0]):
        yield from split_records(value for _, value in own)


def _groups(rows: Iterator[tuple], limit: int = 8_000_000) -> Iterator[list[tuple]]:
    """Rows in groups of about ``limit`` bytes in their last column."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[-1]) + 500
        if size > limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Header and payload of every record in a folder of archives, whole-file gzip or one
    member for each record. Every archive is inflated once, as a stream."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(_stream(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary()) for column in zip(*group)],
                                             ["header", "payload"])

    return _pieces(spark, folder).mapInArrow(parse, "header binary, payload binary")


def member(record: bytes, level: int = 6) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte of a member is the top byte of its length, which is zero below 16 MiB; a
    longer record is followed by an empty member, which readers skip.
    """
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    return packed if packed[-1] == 0 else packed + member(b"", level)


def normalise(spark: SparkSession, source: str, folder: str, level: int = 6) -> None:
    """Rewrite a folder of archives so that every record is its own gzip member.

    The new archives are ``folder/archives/<archive>.warc.gz``. The sidecar index, Parquet in
    ``folder/index``, has each record's archive, the offset and length of its member there,
    and its WARC-Record-ID.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, offset = TaskContext.get().partitionId(), 0

        def lines() -> Iterator[tuple]:
            nonlocal offset
            for header, payload in _stream(batches):
                packed = member(b"".join((VERSION.encode(), header, payload, END.encode())), level)
                name = _RECORD_ID.search(header)
                # Spark ends every line with the separator: the zero byte that every member ends with.
                yield "archive", archive, offset, packed[:-1]
                yield "index", archive, offset, b"%d %d %d %s" % (archive, offset, len(packed), name[1] if name else b"")
                offset += len(packed)

        for group in _groups(lines()):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*group), kinds)],
                                             ["kind", "archive", "offset", "value"])

    # One pass writes both: a task's members go to one file, its lines of the index to another.
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()]
    _pieces(spark, source).mapInArrow(pack, "kind string, archive long, offset long, value binary") \
        .sortWithinPartitions("kind", "archive", "offset") \
        .select("kind", "archive", F.col("value").cast("string")) \
        .write.partitionBy("kind", "archive").option("lineSep", "\0").text(f"{folder}/unnamed")
    _name_archives(spark, f"{folder}/unnamed", f"{folder}/archives")
    part = F.split("value", " ", 4)
    spark.read.option("lineSep", "\0").text(f"{folder}/unnamed/kind=index").select(
        *(part[i].cast("long").alias(name) for i, name in enumerate(("archive", "offset", "length"))),
        F.nullif(part[3], F.lit("")).alias("record_id")).write.parquet(f"{folder}/index")


def _name_archives(spark: SparkSession, written: str, folder: str) -> None:
    """Give Spark's part files, one for each archive, the names that archives have."""
    paths = spark._jvm.org.apache.hadoop.fs
    files = paths.Path(written).getFileSystem(spark._jsc.hadoopConfiguration())
    for made in (folder, f"{written}/kind=index"):  # without records Spark makes neither
        files.mkdirs(paths.Path(made))
    for part in files.globStatus(paths.Path(f"{written}/kind=archive/archive=*/part-*")) or []:
        number = part.getPath().getParent().getName().removeprefix("archive=")
        if not files.rename(part.getPath(), paths.Path(f"{folder}/{number}.warc.gz")):
            raise OSError(f"could not name archive {number} in {folder}")


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, normalise the archives, and list what they hold when read back:
    payload size and digest, and the page that a repeated payload refers to."""
    folder = folder or f"{shared_dir(spark)}/brandscope/warc/{uuid.uuid4().hex}"
    write_streams(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"),
                  f"{folder}/streams")
    normalise(spark, f"{folder}/streams", folder, level=3)
    header = F.col("header").cast("string")
    value = lambda name, pattern: F.regexp_extract(header, rf"(?m)^{name}: {pattern}\r?$", 1)
    page = lambda name: F.nullif(value(name, "<urn:page:(-?[0-9]+)>"), F.lit("")).cast("long")
    revisit = value("WARC-Type", "(.*?)") == "revisit"
    # The hash is a column of its own, so that it is taken once and not for every letter.
    return read_records(spark, f"{folder}/archives").withColumn("sha1", F.sha1("payload")).select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, value("X-Full-Payload-Length", "([0-9]+)").cast("long"))
        .otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, value("WARC-Payload-Digest", "sha1:(.*?)"))
        .otherwise(base32(F.col("sha1"))).alias("payload_digest"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"))
