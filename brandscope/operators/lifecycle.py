"""How many customers a brand wins, keeps, wins back and loses from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.operators.joins import bounded_broadcast

# Extract files carry year and month after the first underscore of their name.
FILE_MONTH = r"^[^_]*_([0-9]{4})(0[1-9]|1[0-2])"


def file_month(source_file: str = "source_file") -> Column:
    """First day of the month that a file describes; null if its name gives none."""
    part = lambda group: F.regexp_extract(source_file, FILE_MONTH, group).cast("int")
    return F.when(F.col(source_file).rlike(FILE_MONTH), F.make_date(part(1), part(2), F.lit(1)))


def monthly_customer_flow(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Per name in ``brands`` and month: customers active, new, kept, back and lost.

    ``rows`` has ``month, party_id, brand_name, txn``; rows without a month don't count. A party is
    active for a brand in a month when its counts add up to more than zero. Every month between
    the first and the last of ``rows`` has a row, also without customers."""
    names = brands.select("brand_name").distinct()
    wanted = bounded_broadcast(names, *names.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("brand_name")), F.lit(0))).first())
    active = rows.where("month IS NOT NULL").join(wanted, "brand_name", "left_semi") \
        .groupBy("party_id", "brand_name", "month").agg(F.sum("txn").alias("txn")).where("txn > 0")

    own = Window.partitionBy("party_id", "brand_name").orderBy("month")
    seen = active.withColumn("before", F.lag("month").over(own)).withColumn("after", F.lead("month").over(own))
    kept = F.col("before") == F.add_months("month", -1)
    counts = seen.groupBy("brand_name", "month").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(~kept).alias("n_back"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.add_months("month", 1))).alias("n_leaving"))

    first, last = rows.agg(F.min("month"), F.max("month")).first()
    months = names.select("brand_name", F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    every = months.join(counts, ["brand_name", "month"], "left").na.fill(0)
    # Who isn't active in the month after is lost in that month.
    lost = F.lag("n_leaving", 1, 0).over(Window.partitionBy("brand_name").orderBy("month"))
    return every.select("brand_name", "month", "n_active", "n_new", "n_kept", "n_back", lost.alias("n_lost"))
