"""Audits of the feeds and of the matrix: delivery quality, duplicates, lateness, name
variants, keys lost in encoding, reconciliation of totals and matrix statistics.

All of them are grouped aggregations with partial aggregation before the shuffle, so a
hot brand, party or group of copies costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.functions.columns import TRAIN_CLOSE, closing_time, normal_name, ntz
from brandscope.operators.joins import bounded_broadcast, dealt_by
from brandscope.operators.prepare import Dictionary
from brandscope.sources import feeds

PRIMARY_COLUMNS = ["party_id", "mcc", "brand_name", "txn", "split", "extract_ts", "source_file"]


def _copies(primary_raw: DataFrame) -> DataFrame:
    """Every distinct primary row (nulls equal nulls) with ``n_copies``, how often it occurs."""
    return dealt_by(primary_raw, "party_id", "brand_name", "extract_ts") \
        .groupBy(*PRIMARY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def feed_quality_report(primary_raw: DataFrame, secondary_raw: DataFrame) -> DataFrame:
    """Per (feed, source_file): input, header, malformed, well-formed and repeated counts and
    the well-formed txn total. Copies are counted by first grouping identical rows (primary:
    all columns; secondary: the line text), so no group is ever collected."""
    ok = (F.col("party_id").isNotNull() & F.col("brand_name").isNotNull()
          & F.col("txn").isNotNull())
    copies = _copies(primary_raw).withColumnRenamed("n_copies", "c")
    primary = copies.groupBy("source_file").agg(
        F.max("split").alias("split"),
        F.sum("c").alias("n_input"),
        F.lit(0).cast("long").alias("n_header"),
        F.coalesce(F.sum(F.when(~ok, F.col("c"))), F.lit(0)).alias("n_malformed"),
        F.coalesce(F.sum(F.when(ok, F.col("c"))), F.lit(0)).alias("n_wellformed"),
        F.count_if(ok).alias("n_distinct"),
        F.sum(F.when(ok, F.col("txn") * F.col("c"))).alias("txn_total"),
    ).withColumn("feed", F.lit("primary"))

    lines = secondary_raw.groupBy("source_file", "value").agg(
        F.count(F.lit(1)).alias("c"), F.max("split").alias("split"))
    judged = feeds.classify_secondary(lines)
    good = ~F.col("is_header") & F.col("reason").isNull()
    secondary = judged.groupBy("source_file").agg(
        F.max("split").alias("split"),
        F.sum("c").alias("n_input"),
        F.coalesce(F.sum(F.when(F.col("is_header"), F.col("c"))), F.lit(0)).alias("n_header"),
        F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("c"))), F.lit(0))
        .alias("n_malformed"),
        F.coalesce(F.sum(F.when(good, F.col("c"))), F.lit(0)).alias("n_wellformed"),
        F.count_if(good).alias("n_distinct"),
        F.sum(F.when(good, F.col("txn") * F.col("c"))).alias("txn_total"),
    ).withColumn("feed", F.lit("secondary"))

    both = primary.unionByName(secondary)
    return both.select(
        "feed", "source_file", "split",
        F.col("n_input").cast("long"), F.col("n_header").cast("long"),
        F.col("n_malformed").cast("long"), F.col("n_wellformed").cast("long"),
        (F.col("n_wellformed") - F.col("n_distinct")).cast("long").alias("n_repeated"),
        F.coalesce(F.col("txn_total"), F.lit(0.0)).alias("txn_total"))


def duplicate_feed_rows(primary_raw: DataFrame) -> DataFrame:
    """Distinct primary rows delivered at least twice (nulls equal nulls), with n_copies."""
    return _copies(primary_raw).where(F.col("n_copies") >= 2)


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per (feed, split): rows, late rows (landed at or after the period's close), their txn
    and the latest landing time. ``rows`` are well-formed rows with extract_ts."""
    late = F.col("extract_ts") >= closing_time(F.col("split"))
    return rows.groupBy("feed", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("txn"))), F.lit(0.0)).alias("txn_late"),
        F.max("extract_ts").alias("max_extract_ts"))


def train_snapshot_as_of(rows: DataFrame, as_of: str = TRAIN_CLOSE) -> DataFrame:
    """Train pair totals from rows that landed before ``as_of`` (UTC)."""
    return (rows.where((F.col("split") == "train") & (F.col("extract_ts") < ntz(as_of)))
            .groupBy("party_id", "brand_name").agg(F.sum("txn").alias("txn")))


def brand_name_variants(rows: DataFrame) -> DataFrame:
    """Normal forms (trimmed, spaces collapsed, lower-cased) with two or more spellings."""
    spellings = rows.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy(normal_name(F.col("brand_name")).alias("norm_name")).agg(
        F.array_sort(F.collect_list("brand_name")).alias("spellings"),
        F.sum("n").alias("n_rows"))
    return grouped.where(F.size("spellings") >= 2).select(
        "norm_name", "spellings", F.col("n_rows").cast("long"))


def secondary_only_entities(secondary_rows: DataFrame, customers: Dictionary,
                            brands: Dictionary) -> DataFrame:
    """Secondary parties and brands missing from the dictionaries, with lines and txn."""
    party_keys = bounded_broadcast(customers.df.select("party_id"), customers.count,
                                   customers.key_bytes)
    brand_keys = bounded_broadcast(brands.df.select("brand_name"), brands.count,
                                   brands.key_bytes)
    parties = (secondary_rows.join(party_keys, "party_id", "left_anti")
               .groupBy(F.col("party_id").alias("value"))
               .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("txn").alias("txn_total"))
               .withColumn("kind", F.lit("party")))
    names = (secondary_rows.join(brand_keys, "brand_name", "left_anti")
             .groupBy(F.col("brand_name").alias("value"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("txn").alias("txn_total"))
             .withColumn("kind", F.lit("brand")))
    return parties.unionByName(names).select("kind", "value", F.col("n_lines").cast("long"),
                                             "txn_total")


def feed_reconciliation(rows: DataFrame, pairs: DataFrame, encoded: DataFrame,
                        lost: DataFrame) -> DataFrame:
    """Per split: txn per feed, pairs, encoded rows and txn, and txn lost in encoding.

    Each input is reduced to at most two rows (one per split) before the joins."""
    by_feed = rows.groupBy("split").agg(
        F.coalesce(F.sum(F.when(F.col("feed") == "primary", F.col("txn"))), F.lit(0.0))
        .alias("primary_txn"),
        F.coalesce(F.sum(F.when(F.col("feed") == "secondary", F.col("txn"))), F.lit(0.0))
        .alias("secondary_txn"))
    n_pairs = pairs.groupBy("split").agg(F.count(F.lit(1)).alias("n_pairs"))
    enc = encoded.groupBy("split").agg(F.count(F.lit(1)).alias("n_encoded"),
                                       F.sum("txn").alias("encoded_txn"))
    lost_txn = lost.groupBy("split").agg(F.sum("txn").alias("lost_txn"))
    return (by_feed.join(n_pairs, "split", "full").join(enc, "split", "full")
            .join(lost_txn, "split", "full")
            .select("split",
                    F.coalesce("primary_txn", F.lit(0.0)).alias("primary_txn"),
                    F.coalesce("secondary_txn", F.lit(0.0)).alias("secondary_txn"),
                    F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
                    F.coalesce("n_encoded", F.lit(0)).cast("long").alias("n_encoded"),
                    F.coalesce("encoded_txn", F.lit(0.0)).alias("encoded_txn"),
                    F.coalesce("lost_txn", F.lit(0.0)).alias("lost_txn")))


def split_overlap(pairs: DataFrame, customers: Dictionary, brands: Dictionary) -> DataFrame:
    """Validation parties and brands already known from train versus cold-start ones."""
    valid = pairs.where(F.col("split") == "valid")
    party_keys = customers.df.select("party_id", F.lit(True).alias("known"))
    brand_keys = brands.df.select("brand_name", F.lit(True).alias("known"))

    def one(kind: str, key: str, keys: DataFrame, size: Dictionary) -> DataFrame:
        per_key = valid.groupBy(key).agg(F.sum("txn").alias("txn"))
        flagged = per_key.join(bounded_broadcast(keys, size.count, size.key_bytes), key, "left")
        return flagged.agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(F.col("known").isNotNull()).alias("n_known"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("txn"))), F.lit(0.0))
            .alias("new_txn")).withColumn("kind", F.lit(kind))

    both = one("party", "party_id", party_keys, customers).unionByName(
        one("brand", "brand_name", brand_keys, brands))
    return both.select("kind", F.col("n_valid").cast("long"), F.col("n_known").cast("long"),
                       (F.col("n_valid") - F.col("n_known")).cast("long").alias("n_new"),
                       "new_txn")


def brand_mcc_mix(primary_rows: DataFrame) -> DataFrame:
    """Per primary brand: distinct category codes, the code with most txn (ties: smallest
    code) and its share of the brand's txn (NULL when the total is not positive)."""
    per_code = (primary_rows.where(F.col("mcc").isNotNull())
                .groupBy("brand_name", "mcc").agg(F.sum("txn").alias("txn")))
    per_brand = per_code.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("n_mcc"),
        F.min(F.struct((F.lit(0.0) - F.col("txn")).alias("neg"), F.col("mcc"))).alias("top"),
        F.sum("txn").alias("total"))
    top_txn = F.lit(0.0) - F.col("top.neg")
    return per_brand.select(
        "brand_name", F.col("n_mcc").cast("long"), F.col("top.mcc").alias("top_mcc"),
        F.when(F.col("total") > 0, top_txn / F.col("total")).alias("top_share"))


def top_brands_by_customers(pairs: DataFrame, limit: int = 20) -> DataFrame:
    """The brands with most distinct train parties (pairs are unique per party and brand),
    then most txn, then by name; a top-k report, so the limit is the feature."""
    per_brand = (pairs.where(F.col("split") == "train").groupBy("brand_name")
                 .agg(F.count(F.lit(1)).alias("n_parties"), F.sum("txn").alias("total_txn")))
    order = [F.col("n_parties").desc(), F.col("total_txn").desc(), F.col("brand_name").asc()]
    top = per_brand.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "brand_name", F.col("n_parties").cast("long"), "total_txn")


def matrix_stats(stage: str, interactions: DataFrame) -> DataFrame:
    """Rows, distinct customers and brands, txn and density per split of one matrix. Both
    splits have a row, also when they are empty."""
    splits = interactions.sparkSession.createDataFrame([("train",), ("valid",)], "split string")
    stats = interactions.unionByName(splits, allowMissingColumns=True).groupBy("split").agg(
        F.count("cust_id").alias("n_rows"),
        F.countDistinct("cust_id").alias("n_customers"),
        F.countDistinct("brand_id").alias("n_brands"),
        F.sum("txn").alias("total_txn"))
    cells = F.col("n_customers").cast("double") * F.col("n_brands").cast("double")
    return stats.select(F.lit(stage).alias("stage"), "split", F.col("n_rows").cast("long"),
                        F.col("n_customers").cast("long"), F.col("n_brands").cast("long"),
                        "total_txn",
                        F.when(F.col("n_rows") > 0, F.col("n_rows") / cells).alias("density"))
