"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count field is well-formed when, after surrounding white space is removed, it is an
# optional sign, digits, and optionally a point followed by digits.
_COUNT_CAPTURE = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"

# Literal header token of the secondary feed; a line whose first field equals it is a header.
HEADER_TOKEN = "party_id"

# Scale applied to counts before the logarithm: rating = ln(1 + scale * txn).
RATING_SCALE = 10000.0
# Counts at or below this value have no logarithm at the default scale.
MIN_LOGGABLE_TXN = -0.0001

# Cutoffs of the hit-rate curve.
HIT_RATE_CUTOFFS = (1, 3, 5, 8, 10, 12, 15, 20, 30, 50, 100, 200)

# Closing times (UTC) of the two periods; rows landing at or after them are late.
TRAIN_CLOSE = "2025-10-04 00:00:00"
VALID_CLOSE = "2026-01-04 00:00:00"


def parse_count(field: Column) -> Column:
    """The decimal count in ``field`` as a double, or NULL when it is not one."""
    return F.regexp_extract(field, _COUNT_CAPTURE, 1).try_cast("double")


def escaped(sep: str) -> str:
    """The pattern that matches ``sep`` itself. Spark splits at one escaped character without
    compiling a pattern for every row."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def ntz(text: str) -> Column:
    """A timestamp-without-time-zone literal (the feeds store UTC wall-clock times)."""
    return F.to_timestamp_ntz(F.lit(text))


def closing_time(split: Column) -> Column:
    """Closing time of the period a row's split describes."""
    return (F.when(split == "train", ntz(TRAIN_CLOSE))
            .when(split == "valid", ntz(VALID_CLOSE)))


def log_rating(txn: Column, scale: float = RATING_SCALE) -> Column:
    """ln(1 + scale * txn); callers must reject counts at or below -1/scale first."""
    return F.log(F.lit(1.0) + F.lit(float(scale)) * txn.cast("double"))


def dot(left: Column, right: Column) -> Column:
    """Dot product of two numeric arrays of equal length, in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def standin_customer_factors(cust_id: Column, rank: int = 4) -> Column:
    """Exact integer stand-in customer vector: component j is ((c*(7+6j) + 3j) mod 101) - 50."""
    c = cust_id.cast("long")
    return F.array(*[(F.pmod(c * (7 + 6 * j) + 3 * j, F.lit(101)) - 50).cast("double")
                     for j in range(rank)])


def standin_brand_factors(brand_id: Column, rank: int = 4) -> Column:
    """Exact integer stand-in brand vector: component j is ((b*(11+4j) + 5j) mod 97) - 48."""
    b = brand_id.cast("long")
    return F.array(*[(F.pmod(b * (11 + 4 * j) + 5 * j, F.lit(97)) - 48).cast("double")
                     for j in range(rank)])


def normal_name(name: Column) -> Column:
    """Brand name with outer white space removed, inner runs collapsed, then lower-cased."""
    collapsed = F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(collapsed)


# Bands of the number of kept train brands, from few to many.
ACTIVITY_BANDS = ("4-5", "6-9", "10-19", "20+")


def activity_band(n_brands: Column) -> Column:
    """Band of a customer's number of kept train brands."""
    return (F.when(n_brands >= 20, "20+")
            .when(n_brands >= 10, "10-19")
            .when(n_brands >= 6, "6-9")
            .when(n_brands >= 4, "4-5"))
