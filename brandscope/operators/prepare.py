"""Building the interaction matrix: merge the feeds, number customers and brands, encode.

Dictionaries come from the primary train feed only, so parties and brands seen only in
the secondary feed or only in the validation period get no id, while secondary counts for
known keys are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandscope.functions.columns import normal_name
from brandscope.functions.ids import Numbered, number_keys, number_rows
from brandscope.operators.joins import bounded_broadcast, dealt_by


@dataclass(frozen=True)
class Dictionary:
    """A name-to-id table with its measured size (used to decide broadcasts)."""

    df: DataFrame
    count: int
    key_bytes: int

    @classmethod
    def of(cls, numbered: Numbered) -> "Dictionary":
        return cls(numbered.df, numbered.count, numbered.key_bytes)


def pair_totals(rows: DataFrame) -> DataFrame:
    """Sum txn per (split, party_id, brand_name) over a bag union of well-formed rows.

    Category codes, landing times and repeats play no part: a repeated row counts each
    time. Most rows are a pair of their own, so they are dealt out before they are summed: sums
    of a whole input file would take memory and hardly merge anything. They are dealt by party,
    which later joins with the customer dictionary also need, so that those don't shuffle again.
    """
    return dealt_by(rows, "party_id").groupBy("split", "party_id", "brand_name").agg(F.sum("txn").alias("txn"))


def customer_dictionary(primary_rows: DataFrame) -> Dictionary:
    """Distinct parties of the primary train rows, numbered 1..n in binary order."""
    train = primary_rows.where(F.col("split") == "train")
    return Dictionary.of(number_keys(train, "party_id", "cust_id"))


def brand_dictionary(primary_rows: DataFrame) -> Dictionary:
    """Distinct brand names of the primary train rows, numbered 1..m in binary order."""
    train = primary_rows.where(F.col("split") == "train")
    return Dictionary.of(number_keys(train, "brand_name", "brand_id"))


def dictionaries(primary_rows: DataFrame) -> tuple[Dictionary, Dictionary]:
    """Customer and brand dictionaries from one numbering pass.

    The distinct (kind, key) pairs of the primary train rows are numbered together, brands
    (kind 0) before parties (kind 1), so a brand's number is its id and a party's id is its
    number minus the brand count. Ids are the same as numbering each dictionary on its
    own: dense from 1, in binary order of the key.
    """
    train = primary_rows.where(F.col("split") == "train")
    keys = (train.select(F.lit(0).alias("kind"), F.col("brand_name").alias("key"))
            .unionByName(train.select(F.lit(1).alias("kind"), F.col("party_id").alias("key")))
            .where(F.col("key").isNotNull()).distinct())
    numbered = number_rows(keys, ["kind", "key"], "n", size_col="key", group_col="kind")
    size = numbered.by_group
    n_brands = size.get(0, (0, 0))[0]
    brands = numbered.df.where(F.col("kind") == 0).select(
        F.col("key").alias("brand_name"), F.col("n").alias("brand_id"))
    customers = numbered.df.where(F.col("kind") == 1).select(
        F.col("key").alias("party_id"), (F.col("n") - F.lit(n_brands)).alias("cust_id"))
    return (Dictionary(customers, *size.get(1, (0, 0))),
            Dictionary(brands, *size.get(0, (0, 0))))


def encode_pairs(pairs: DataFrame, customers: Dictionary, brands: Dictionary) -> DataFrame:
    """Replace names by ids; pairs whose party or brand has no id are dropped.

    The brand dictionary is broadcast when its measured size allows it; the customer
    dictionary grows with the data and is joined by a shuffle on party_id.
    """
    brand_side = bounded_broadcast(brands.df, brands.count, brands.key_bytes)
    customer_side = bounded_broadcast(customers.df, customers.count, customers.key_bytes)
    return (pairs
            .join(brand_side, "brand_name", "inner")
            .join(customer_side, "party_id", "inner")
            .select("split", "cust_id", "brand_id", "txn"))


def unencodable_pairs(pairs: DataFrame, customers: Dictionary, brands: Dictionary) -> DataFrame:
    """Pair totals lost in encoding, with the reason: unknown party, brand or both."""
    brand_keys = bounded_broadcast(brands.df.select("brand_name", F.lit(True).alias("_kb")),
                                   brands.count, brands.key_bytes)
    customer_keys = bounded_broadcast(
        customers.df.select("party_id", F.lit(True).alias("_kp")),
        customers.count, customers.key_bytes)
    flagged = (pairs
               .join(brand_keys, "brand_name", "left")
               .join(customer_keys, "party_id", "left"))
    reason = (F.when(F.col("_kp").isNull() & F.col("_kb").isNull(), "unknown_both")
              .when(F.col("_kp").isNull(), "unknown_party")
              .when(F.col("_kb").isNull(), "unknown_brand"))
    return (flagged.where(F.col("_kp").isNull() | F.col("_kb").isNull())
            .select("split", "party_id", "brand_name", "txn", reason.alias("reason")))


def canonical_names(rows: DataFrame) -> DataFrame:
    """``brand_name, norm_name, canonical``: every spelling with its normal form and the spelling
    that most rows of that form have, ties by binary order."""
    spellings = rows.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("norm_name", normal_name(F.col("brand_name")))
    usual = spellings.groupBy("norm_name").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "brand_name")).alias("first"))
    return spellings.join(usual, "norm_name").select(
        "brand_name", "norm_name", F.col("first.brand_name").alias("canonical"))


def with_canonical_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with every brand under its canonical name."""
    return rows.join(names.select("brand_name", "canonical"), "brand_name") \
        .select(*(F.col("canonical").alias(c) if c == "brand_name" else F.col(c) for c in rows.columns))


def canonical_targets(targets_raw: DataFrame, names: DataFrame) -> DataFrame:
    """The target list under canonical names; names whose normal form is in no feed stay."""
    forms = names.select("norm_name", "canonical").distinct()
    return targets_raw.withColumn("norm_name", normal_name(F.col("brand_name"))).join(forms, "norm_name", "left") \
        .select(*(F.coalesce("canonical", "brand_name").alias(c) if c == "brand_name" else F.col(c)
                  for c in targets_raw.columns))
