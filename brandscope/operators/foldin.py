"""Vectors for customers that a trained model doesn't know, and what a score is made of.

A customer's vector is the solution of a small regularised system over the brands they bought,
with the model's brand vectors held fixed. This is the step that training itself does for each
customer, so a folded-in vector can be scored like a trained one and the model stays as it is.

The same system tells how much each purchase adds to the score of a brand.

The sums of each system are ordinary aggregations. They are much wider than a purchase, so callers
deal the purchases by customer first and the sums aren't shuffled. The systems are solved many at a
time. Reasons are found from a customer's list of purchases, at most one for each brand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandscope.functions.columns import log_rating
from brandscope.functions.matrices import candidate_matrix, vectors
from brandscope.operators.joins import bounded_broadcast, dealt_by


def _products(rank: int) -> list[Column]:
    """The different products of two components of the vector ``y``."""
    return [F.col("y")[i] * F.col("y")[j] for i in range(rank) for j in range(i, rank)]


def symmetric(upper: np.ndarray, rank: int) -> np.ndarray:
    """Whole matrices from rows that hold their upper triangles."""
    whole = np.zeros((len(upper), rank, rank))
    rows, columns = np.triu_indices(rank)
    whole[:, rows, columns] = upper
    whole[:, columns, rows] = upper
    return whole


def _systems(purchases: DataFrame, brand_factors: DataFrame, id_col: str,
             alpha: float) -> tuple[np.ndarray, DataFrame, DataFrame] | None:
    """What all customers' systems share, the purchases that count with the vector ``y`` and the
    confidence ``c`` of each, and their sums per customer. None if no brand has a vector."""
    brands = brand_factors.select("brand_id", F.col("features").cast("array<double>").alias("y"))
    first = brands.first()
    if first is None:
        return None
    rank = len(first["y"])
    everyone = brands.agg(F.array(*map(F.sum, _products(rank)))).first()[0]
    size = brands.count()
    bought = purchases.where("txn > 0").join(bounded_broadcast(brands, size, 8 * rank * size), "brand_id") \
        .withColumn("c", F.lit(float(alpha)) * log_rating(F.col("txn")))
    sums = bought.groupBy(id_col).agg(
        F.array(*(F.sum(F.col("c") * product) for product in _products(rank))).alias("b"),
        F.array(*(F.sum((F.col("c") + 1) * F.col("y")[i]) for i in range(rank))).alias("right"),
        F.count(F.lit(1)).cast("double").alias("n"))
    return symmetric(np.array([everyone]), rank)[0], bought, sums


def _left_sides(batch: pa.RecordBatch, gram: np.ndarray, reg_param: float) -> np.ndarray:
    """The matrix of each customer's system."""
    rank, n = len(gram), batch.column("n").to_numpy()
    return gram + symmetric(vectors(batch.column("b")), rank) + reg_param * n[:, None, None] * np.eye(rank)


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def fold_in(purchases: DataFrame, brand_factors: DataFrame, id_col: str = "party_id",
            reg_param: float = 0.1, alpha: float = 1.0) -> DataFrame:
    """``id_col, features`` from ``purchases`` (``id_col, brand_id, txn``, a row per pair).

    Only counts above zero of brands with a vector take part; customers without any have no row."""
    schema = f"{id_col} {purchases.schema[id_col].dataType.simpleString()}, features array<double>"
    systems = _systems(purchases, brand_factors, id_col, alpha)
    if systems is None:
        return purchases.sparkSession.createDataFrame([], schema)
    gram, _, sums = systems

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.linalg.solve(_left_sides(batch, gram, reg_param), vectors(batch.column("right"))[:, :, None])
                yield pa.RecordBatch.from_arrays([batch.column(id_col), _lists(found[:, :, 0])], [id_col, "features"])

    return sums.mapInArrow(solve, schema)


_REASONS = "cust_id int, target_id int, place int, brand_id int, contribution double, score double"
# Purchases that are weighed at once, each for one explained brand.
BLOCK_REASONS = 1_000_000


def _customer_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same customers in slices of about ``BLOCK_REASONS`` pairs of purchase and explained brand."""
    for batch in batches:
        pairs = np.cumsum(batch.column("bought").value_lengths().to_numpy().astype(np.int64)
                          * batch.column("ranked").value_lengths().to_numpy())
        starts = np.flatnonzero(np.diff(pairs // BLOCK_REASONS, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def score_reasons(ranked: DataFrame, purchases: DataFrame, brand_factors: DataFrame, candidates: DataFrame,
                  places: int = 3, reg_param: float = 0.1, alpha: float = 1.0) -> DataFrame:
    """The purchases that add most to the score of each ranked brand: ``cust_id, target_id, place,
    brand_id, contribution, score``, places from 1, equal contributions by brand id.

    ``ranked`` holds a customer's brands to explain, ``candidates`` their vectors; the model's
    settings are those it was trained with. Further columns of ``ranked`` follow each reason, which
    takes less than joining them to the reasons. The contributions of all of a customer's purchases add
    up to the score. Customers without purchases that count have no row."""
    further = [c for c in ranked.columns if c not in ("cust_id", "ranked")]
    schema = T.StructType([*T.StructType.fromDDL(_REASONS), *ranked.select(*further).schema])
    systems = _systems(dealt_by(purchases, "cust_id"), brand_factors, "cust_id", alpha)
    if systems is None:
        return purchases.sparkSession.createDataFrame([], schema)
    gram, bought, sums = systems
    ids, targets = candidate_matrix(candidates)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _customer_blocks(batches):
            lists = batch.column("ranked")
            explained = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            vector = targets[np.searchsorted(ids, explained.field("brand_id").to_numpy())]
            weights = np.linalg.solve(_left_sides(batch, gram, reg_param)[owner], vector[:, :, None])[:, :, 0]

            # Every explained brand meets all purchases of its customer.
            own = batch.column("bought").value_lengths().to_numpy().astype(np.int64)
            purchase = batch.column("bought").flatten()
            met = own[owner]
            row = np.repeat(np.arange(len(owner)), met)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(met) - met, met)
            item = (np.cumsum(own) - own)[owner][row] + nth
            y = vectors(purchase.field("y"))
            product = sum(weights[row, i] * y[item, i] for i in range(len(gram)))
            contribution = (1 + purchase.field("c").to_numpy())[item] * product
            brand = purchase.field("brand_id").to_numpy()[item]
            # Sorting keeps each explained brand's purchases together, so ``nth`` is now their place.
            best = np.lexsort((brand, -contribution, row))[nth < places]
            of, customer = pa.array(row[best]), pa.array(owner[row[best]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("cust_id").take(customer), explained.field("brand_id").take(of),
                 pa.array((nth[nth < places] + 1).astype(np.int32)), pa.array(brand[best]), pa.array(contribution[best]),
                 explained.field("score").take(of), *(batch.column(c).take(customer) for c in further)],
                schema.names)

    lists = bought.groupBy("cust_id").agg(F.collect_list(F.struct("brand_id", "c", "y")).alias("bought"))
    return ranked.where(F.size("ranked") > 0).join(sums, "cust_id").join(lists, "cust_id") \
        .select("cust_id", "ranked", "b", "n", "bought", *further).mapInArrow(explain, schema)
