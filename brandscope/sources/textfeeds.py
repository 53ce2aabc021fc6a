"""Readers for feeds delivered as delimited text files, producing the same layouts as the
Parquet tables, so every operator and job runs unchanged on text input.

* Primary extract files: lines ``party_id<sep>mcc<sep>brand_name<sep>txn`` with no
  header; further fields are ignored. A line with fewer fields, or whose count does not parse,
  keeps NULL in the missing fields and is quarantined like any incomplete row.
* Secondary extract files: kept as raw lines (``source_file, line_no, value``) for the
  secondary parser, which handles headers and malformed lines.
* Target list: lines ``entry<sep>brand_name``; an empty line is an entry with no name.

A line feed, a carriage return or both end a line. The file name and its modification time (the
landing time, as wall-clock time of the session time zone, which ``build_session`` sets to UTC)
come from the file source's ``_metadata`` column. Large files are read in many splits: a split's
first line number is one more than the number of lines in the splits before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.functions.columns import escaped, parse_count
from brandscope.session import cut_lineage
from brandscope.sources.feeds import PRIMARY_SCHEMA, SECONDARY_SCHEMA, TARGET_SCHEMA


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, extract_ts, line_no, value) for every line of every file, without its end.

    The lines are written once with their file, split and row number. Row numbers count up
    within a split, so only the splits' sizes have to be added up, one row for each. Those few rows
    go to the lines, so that the text itself isn't shuffled."""
    lines = cut_lineage(spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("extract_ts"),
        F.monotonically_increasing_id().alias("row")))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(splits), ["file", "split"]).select(
        "source_file", "extract_ts", (F.col("row") + F.col("shift")).alias("line_no"), "value")


def read_primary_text(spark: SparkSession, path: str, split: str, sep: str = ",") -> DataFrame:
    """Primary extract files as rows of the ``feed_primary`` layout."""
    lines = _file_lines(spark, path)
    fields = F.split(F.col("value"), escaped(sep), -1)
    enough = F.size(fields) >= 4
    return lines.select(
        F.when(enough, fields[0]).alias("party_id"),
        F.when(enough, fields[1]).alias("mcc"),
        F.when(enough, fields[2]).alias("brand_name"),
        F.when(enough, parse_count(fields[3])).alias("txn"),
        F.lit(split).alias("split"), "extract_ts", "source_file",
    ).select(*[F.col(f.name).cast(f.dataType) for f in PRIMARY_SCHEMA.fields])


def read_secondary_text(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Secondary extract files as raw lines of the ``feed_secondary_raw`` layout."""
    lines = _file_lines(spark, path)
    return lines.select("source_file", "line_no", "value", F.lit(split).alias("split"),
                        "extract_ts") \
        .select(*[F.col(f.name).cast(f.dataType) for f in SECONDARY_SCHEMA.fields])


def read_target_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The target list file as (entry_no, brand_name); the name is the second field and an
    empty line is an entry without a name."""
    lines = _file_lines(spark, path)
    name = F.try_element_at(F.split(F.col("value"), escaped(sep), -1), F.lit(2))
    return lines.select(F.col("line_no").cast("int").alias("entry_no"),
                        F.when(F.col("value") != "", name).alias("brand_name")) \
        .select(*[F.col(f.name).cast(f.dataType) for f in TARGET_SCHEMA.fields])
