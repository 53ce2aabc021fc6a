"""Readers for the two payment networks' extracts and the target brand list.

Malformed input is set aside with a reason instead of failing the run:

* primary rows need a non-null party, brand and count (the empty string is a valid key;
  zero, negative and fractional counts are valid);
* secondary lines are split at every comma with no quoting. A line whose first field is
  exactly ``party_id`` is a header wherever it occurs. Any other line is well-formed when
  it has exactly three fields and the third is a decimal count after trimming white
  space (which also removes the carriage return of Windows line ends).

Party ids and brand names are always kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandscope.functions.columns import HEADER_TOKEN, escaped, parse_count

PRIMARY_TABLE = "feed_primary"
SECONDARY_TABLE = "feed_secondary_raw"
TARGET_TABLE = "target_brands"

PRIMARY_SCHEMA = T.StructType([
    T.StructField("party_id", T.StringType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("txn", T.DoubleType()),
    T.StructField("split", T.StringType()),
    T.StructField("extract_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

SECONDARY_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("extract_ts", T.TimestampNTZType()),
])

TARGET_SCHEMA = T.StructType([
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("brand_name", T.StringType()),
])

SCHEMAS = {PRIMARY_TABLE: PRIMARY_SCHEMA, SECONDARY_TABLE: SECONDARY_SCHEMA,
           TARGET_TABLE: TARGET_SCHEMA}

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (load_table(spark, tables_dir, PRIMARY_TABLE),
            load_table(spark, tables_dir, SECONDARY_TABLE))


# ---------------------------------------------------------------- primary feed

def _primary_ok() -> F.Column:
    return (F.col("party_id").isNotNull() & F.col("brand_name").isNotNull()
            & F.col("txn").isNotNull())


def read_primary_feed(primary_raw: DataFrame) -> DataFrame:
    """Well-formed primary rows: split, party_id, brand_name, txn (repeats and late rows kept)."""
    return primary_raw.where(_primary_ok()).select("split", "party_id", "brand_name", "txn")


def primary_wellformed(primary_raw: DataFrame) -> DataFrame:
    """Well-formed primary rows with every column, for audits that need files and times."""
    return primary_raw.where(_primary_ok())


def primary_rejects(primary_raw: DataFrame) -> DataFrame:
    """Primary rows missing a party, brand or count, in the quarantine layout."""
    return primary_raw.where(~_primary_ok()).select(
        F.lit("primary").alias("feed"), "split",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("value"),
        F.lit("null_field").alias("reason"))


# -------------------------------------------------------------- secondary feed

def classify_secondary(secondary_raw: DataFrame, sep: str = ",") -> DataFrame:
    """Every secondary line with its parsed fields and outcome.

    Adds ``is_header``, ``reason`` ('field_count', 'bad_count' or NULL), and for
    well-formed lines ``party_id``, ``brand_name`` and ``txn``.
    """
    # A line is split and its count parsed once each, in columns that the outcomes then share.
    split_up = secondary_raw.select("*", F.split("value", escaped(sep), -1).alias("_fields"))
    fields = F.col("_fields")
    parsed = split_up.select("*", parse_count(F.try_element_at(fields, F.lit(3))).alias("_count"))
    three = F.size(fields) == 3
    is_header = F.substring_index(F.col("value"), sep, 1) == F.lit(HEADER_TOKEN)
    is_count = F.col("_count").isNotNull()
    reason = (F.when(is_header, F.lit(None).cast("string"))
              .when(~three, F.lit("field_count"))
              .when(three & ~is_count, F.lit("bad_count")))
    good = ~is_header & three & is_count
    return parsed.select(
        *secondary_raw.columns,
        is_header.alias("is_header"),
        reason.alias("reason"),
        F.when(good, F.try_element_at(fields, F.lit(1))).alias("party_id"),
        F.when(good, F.try_element_at(fields, F.lit(2))).alias("brand_name"),
        F.when(good, F.col("_count")).alias("txn"),
    )


def parse_secondary_feed(secondary_raw: DataFrame) -> DataFrame:
    """Well-formed secondary data lines as typed rows, headers dropped, malformed set aside."""
    return (classify_secondary(secondary_raw)
            .where(~F.col("is_header") & F.col("reason").isNull())
            .select("split", "party_id", "brand_name", "txn", "source_file", "line_no"))


def secondary_wellformed(secondary_raw: DataFrame) -> DataFrame:
    """Well-formed secondary lines with their landing time and raw text."""
    return (classify_secondary(secondary_raw)
            .where(~F.col("is_header") & F.col("reason").isNull())
            .select("split", "party_id", "brand_name", "txn", "source_file", "line_no",
                    "extract_ts", "value"))


def secondary_rejects(secondary_raw: DataFrame) -> DataFrame:
    """Malformed secondary lines (headers excluded), in the quarantine layout."""
    return (classify_secondary(secondary_raw)
            .where(~F.col("is_header") & F.col("reason").isNotNull())
            .select(F.lit("secondary").alias("feed"), "split", "source_file", "line_no",
                    "value", "reason"))


def quarantine_report(primary_raw: DataFrame, secondary_raw: DataFrame) -> DataFrame:
    """Every rejected row or line of both feeds with its reason; repeats listed each time."""
    return primary_rejects(primary_raw).unionByName(secondary_rejects(secondary_raw))


# ------------------------------------------------------------------ both feeds

def wellformed_rows(primary_raw: DataFrame, secondary_raw: DataFrame,
                    with_meta: bool = False) -> DataFrame:
    """Bag union of the well-formed rows of both feeds.

    Columns: feed, split, party_id, brand_name, txn, and with ``with_meta`` also
    extract_ts and source_file.
    """
    cols = ["split", "party_id", "brand_name", "txn"]
    if with_meta:
        cols += ["extract_ts", "source_file"]
    primary = primary_wellformed(primary_raw).select(F.lit("primary").alias("feed"), *cols)
    secondary = secondary_wellformed(secondary_raw).select(
        F.lit("secondary").alias("feed"), *cols)
    return primary.unionByName(secondary)


# ----------------------------------------------------------------- target list

def read_target_list(targets_raw: DataFrame) -> DataFrame:
    """Target names: the non-null brand names of the list (null entries are empty lines)."""
    return targets_raw.where(F.col("brand_name").isNotNull()).select("brand_name")


# ----------------------------------------------------------- one-pass classification

def classified_rows(primary_raw: DataFrame, secondary_raw: DataFrame, sep: str = ",") -> DataFrame:
    """Every input row and line of both feeds, judged once.

    Columns: feed, split, party_id, brand_name, txn, source_file, line_no, value and
    reason. ``reason`` is NULL for well-formed input, 'header' for secondary header lines
    and the quarantine reason otherwise. File, line number and raw text are kept only for
    rejected secondary lines (the quarantine needs them); they are NULL elsewhere, so the
    written table is about the size of the parsed rows rather than a copy of the raw
    input. Writing this once lets every later step read parsed rows instead of parsing
    the raw feeds again.
    """
    primary = primary_raw.select(
        F.lit("primary").alias("feed"), "split", "party_id", "brand_name", "txn",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("value"),
        F.when(~_primary_ok(), F.lit("null_field")).alias("reason"))
    judged = classify_secondary(secondary_raw, sep)
    rejected = ~F.col("is_header") & F.col("reason").isNotNull()
    secondary = judged.select(
        F.lit("secondary").alias("feed"), "split", "party_id", "brand_name", "txn",
        F.when(rejected, F.col("source_file")).alias("source_file"),
        F.when(rejected, F.col("line_no")).alias("line_no"),
        F.when(rejected, F.col("value")).alias("value"),
        F.when(F.col("is_header"), F.lit("header")).otherwise(F.col("reason")).alias("reason"))
    return primary.unionByName(secondary)


def wellformed_from(classified: DataFrame) -> DataFrame:
    """Well-formed rows of a classified frame: feed, split, party_id, brand_name, txn."""
    return classified.where(F.col("reason").isNull()).select(
        "feed", "split", "party_id", "brand_name", "txn")


def quarantine_from(classified: DataFrame) -> DataFrame:
    """Rejected rows of a classified frame, in the quarantine layout."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header")) \
        .select("feed", "split", "source_file", "line_no", "value", "reason")
