"""Structured Streaming versions of ingestion and running totals.

Sources are file streams over the folder the extracts land in. All files that have landed since
the last run are one batch, so a run merges into its table once, however many files there are.
Sinks are ``foreachBatch`` functions that upsert into a
versioned table with the micro-batch id as the version; together with the query's
checkpoint (offsets and commits in the shared folder) this makes every job exactly-once
across restarts: a stopped job resumes from its last committed batch and a replayed batch
is skipped. No watermark is set anywhere, so a row is never dropped however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandscope.functions.columns import closing_time
from brandscope.functions.ids import number_rows
from brandscope.sources import feeds
from brandscope.sources.versioned import VersionedTable, additive_merge


def feed_stream(spark: SparkSession, landing_dir: str, table: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one feed's extracts landing in ``landing_dir``, as single files or as the
    folders of part files that Spark writes. With ``files_per_trigger`` a batch has at most so
    many files, and each batch rewrites the table that it is merged into."""
    stream = spark.readStream.schema(feeds.SCHEMAS[table])
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{landing_dir.rstrip('/')}/{table}*")


def run_available(stream: DataFrame, checkpoint: str, sink) -> None:
    """Process everything that has landed, then stop; resumes from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def wellformed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Well-formed rows of both feeds as one stream: feed, split, party_id, brand_name, txn,
    extract_ts."""
    primary = feeds.primary_wellformed(feed_stream(spark, landing_dir, feeds.PRIMARY_TABLE)) \
        .select(F.lit("primary").alias("feed"), "split", "party_id", "brand_name", "txn",
                "extract_ts")
    secondary = feeds.secondary_wellformed(
        feed_stream(spark, landing_dir, feeds.SECONDARY_TABLE)).select(
        F.lit("secondary").alias("feed"), "split", "party_id", "brand_name", "txn",
        "extract_ts")
    return primary.unionByName(secondary)


PAIR_TOTALS_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()), T.StructField("party_id", T.StringType()),
    T.StructField("brand_name", T.StringType()), T.StructField("txn", T.DoubleType())])


def stream_pair_totals(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Per-split pair totals kept current as rows land; malformed input is quarantined."""
    table = VersionedTable(spark, f"{out_dir}/pair_totals", PAIR_TOTALS_SCHEMA)
    quarantine_root = f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("split", "party_id", "brand_name", "txn")
        sums = rows.groupBy("split", "party_id", "brand_name").agg(F.sum("txn").alias("txn"))
        table.apply_batch(batch_id, lambda current: additive_merge(
            current, sums, ["split", "party_id", "brand_name"], sums=["txn"]))

    run_available(wellformed_stream(spark, landing_dir), f"{out_dir}/_checkpoint", sink)
    _quarantine_stream(spark, landing_dir, quarantine_root)
    return table.read()


def _quarantine_stream(spark: SparkSession, landing_dir: str, root: str) -> None:
    """Rejected rows and lines of both feeds, written once per batch."""
    primary = feeds.primary_rejects(feed_stream(spark, landing_dir, feeds.PRIMARY_TABLE))
    secondary = feeds.secondary_rejects(feed_stream(spark, landing_dir, feeds.SECONDARY_TABLE))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    run_available(primary.unionByName(secondary), f"{root}/_checkpoint", sink)


def stream_secondary_ingest(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Typed secondary lines, each written once; malformed lines to a quarantine table."""
    parsed_root, quarantine_root = f"{out_dir}/parsed", f"{out_dir}/quarantine"
    lines = feeds.classify_secondary(feed_stream(spark, landing_dir, feeds.SECONDARY_TABLE))

    def sink(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(~F.col("is_header") & F.col("reason").isNull()).select(
            "split", "party_id", "brand_name", "txn", "source_file", "line_no")
        bad = batch.where(~F.col("is_header") & F.col("reason").isNotNull()).select(
            F.lit("secondary").alias("feed"), "split", "source_file", "line_no", "value",
            "reason")
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        good.write.mode("overwrite").parquet(f"{parsed_root}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}")

    run_available(lines, f"{out_dir}/_checkpoint", sink)
    return spark.read.parquet(parsed_root).select(
        "split", "party_id", "brand_name", "txn", "source_file", "line_no")


BRAND_TOTALS_SCHEMA = T.StructType([
    T.StructField("brand_name", T.StringType()), T.StructField("total_txn", T.DoubleType()),
    T.StructField("n_rows", T.LongType()), T.StructField("last_extract_ts", T.TimestampNTZType())])


def stream_brand_totals_upsert(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Train totals per brand name, merged in place batch by batch."""
    table = VersionedTable(spark, f"{out_dir}/brand_totals", BRAND_TOTALS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        per_brand = batch.where(F.col("split") == "train").groupBy("brand_name").agg(
            F.sum("txn").alias("total_txn"), F.count(F.lit(1)).alias("n_rows"),
            F.max("extract_ts").alias("last_extract_ts"))
        table.apply_batch(batch_id, lambda current: additive_merge(
            current, per_brand, ["brand_name"], sums=["total_txn", "n_rows"],
            maxima=["last_extract_ts"]))

    run_available(wellformed_stream(spark, landing_dir), f"{out_dir}/_checkpoint", sink)
    return table.read()


LATE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("n_late", T.LongType()),
    T.StructField("txn_late", T.DoubleType())])


def stream_late_row_monitor(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Late rows per feed, split and UTC landing day; late rows are never dropped."""
    table = VersionedTable(spark, f"{out_dir}/late_rows", LATE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(F.col("extract_ts") >= closing_time(F.col("split")))
        per_day = late.groupBy("feed", "split", F.to_date("extract_ts").alias("day")).agg(
            F.count(F.lit(1)).alias("n_late"), F.sum("txn").alias("txn_late"))
        table.apply_batch(batch_id, lambda current: additive_merge(
            current, per_day, ["feed", "split", "day"], sums=["n_late", "txn_late"]))

    run_available(wellformed_stream(spark, landing_dir), f"{out_dir}/_checkpoint", sink)
    return table.read()


DICTIONARY_SCHEMA = T.StructType([
    T.StructField("party_id", T.StringType()), T.StructField("cust_id", T.IntegerType()),
    T.StructField("first_seen", T.TimestampNTZType())])


def stream_dictionary_growth(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Customer ids issued as parties first appear in the primary train stream; ids never
    change. New parties of a batch get the next ids by first_seen, then party_id."""
    table = VersionedTable(spark, f"{out_dir}/customer_dictionary", DICTIONARY_SCHEMA)
    rows = feeds.primary_wellformed(feed_stream(spark, landing_dir, feeds.PRIMARY_TABLE)) \
        .where(F.col("split") == "train").select("party_id", "extract_ts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy("party_id").agg(F.min("extract_ts").alias("seen"))

        def merge(current: DataFrame) -> DataFrame:
            top = current.agg(F.max("cust_id")).first()[0] or 0
            known = (current.join(seen, "party_id", "left")
                     .select("party_id", "cust_id",
                             F.least("first_seen", "seen").alias("first_seen")))
            fresh = seen.join(current.select("party_id"), "party_id", "left_anti") \
                .select("party_id", F.col("seen").alias("first_seen"))
            numbered = number_rows(fresh, ["first_seen", "party_id"], "cust_id", start=top + 1)
            return known.unionByName(numbered.df.select("party_id", "cust_id", "first_seen"))

        table.apply_batch(batch_id, merge)

    run_available(rows, f"{out_dir}/_checkpoint", sink)
    return table.read()
