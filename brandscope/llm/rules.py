"""Quality filtering by a learned decision list that people can read.

Each text gets a few statistics. From labelled documents, sequential covering learns rules
one after the other: a rule grows by the threshold that best separates bad from good among
the rows that earlier rules leave, is pruned on rows kept aside, and is accepted only if it is
precise there. Learning ends with the first rule that isn't. The result is an ordered conditional expression over the statistics, which
Spark evaluates in the same pass that reads the texts; nothing is shuffled.

The rules are learned from at most ``TRAINING_ROWS`` labelled documents (those with the
smallest hash of their id); every document is judged by its whole text. Null and empty texts
have no words and fail the fixed checks. A document with several labels is good if any label
says so. Without labels of both kinds there are no rules, and the fixed checks decide alone.
All is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.llm.mixing import WORD
from brandscope.session import cut_lineage

TRAINING_ROWS = 20_000
# A text fails with fewer words, or with a larger percentage of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED = 50

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\x0c\r"

FEATURES = {
    "words": "n_words",
    "word length": "word_chars / n_words",
    "symbols": "n_symbols / word_chars",
    "capitals": "n_upper / word_chars",
    "marks": "n_marks / word_chars",
    "repeated lines": "n_dup_lines / n_lines",
    "repeated words": "n_repeat_words / n_words",
}
THRESHOLDS = 40
MAX_CONDITIONS = 3
PRECISION = 0.95
MIN_COVERED = 10


def _without(text: str, characters: str) -> Column:
    """How many of the characters the text holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the struct ``stats`` of counts over each whole text.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words in
    windows of three words that the text has at least twice; ``n_dup_lines`` the lines with a
    word that equal an earlier line.
    """
    held = F.struct(*(F.col(c) for c in docs.columns))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(held.alias("row"), text.alias("t")) \
        .withColumn("w", F.regexp_extract_all("t", F.lit(WORD), F.lit(0))) \
        .withColumn("lines", F.filter(F.split("t", "\n", -1), lambda line: F.translate(line, WHITE, "") != "")) \
        .withColumn("n", F.size("w"))
    windows = F.when(F.col("n") >= 3, F.transform(
        F.sequence(F.lit(0), F.col("n") - 3),
        lambda i: F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn("windows", windows)
    # Only texts with a repeated window need the places of their windows in hash order.
    places = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("places", places)
    twice = F.filter("places", lambda p, k: (F.get("places", k - 1)["h"] == p["h"]).eqNullSafe(True)
                     | (F.get("places", k + 1)["h"] == p["h"]).eqNullSafe(True))
    repeated = F.array_distinct(F.flatten(F.transform(
        twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2))))
    stats = F.struct(
        F.col("n").cast("long").alias("n_words"),
        F.length(F.translate("t", WHITE, "")).cast("long").alias("word_chars"),
        _without("t", SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("places").isNotNull(), F.size(repeated)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _without("t", UPPER).alias("n_upper"), _without("t", "!?").alias("n_marks"))
    # Spark moves filters below a projection and would compute the arrays anew for each of
    # their elements there; it doesn't move them below an explode.
    return rows.select("row", F.explode_outer(F.array(stats)).alias("stats")).select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c != "stats"), "stats")


def feature(name: str) -> Column:
    """A feature of the statistics; 0 where a text has nothing to divide by."""
    top, _, bottom = FEATURES[name].partition(" / ")
    value = F.col(f"stats.{top}").cast("double")
    return value if not bottom else F.coalesce(F.try_divide(value, F.col(f"stats.{bottom}")), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=``."""

    feature: str
    above: bool
    threshold: float

    def on(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information that a condition adds about the bad rows it keeps (FOIL's measure)."""
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def _below(cuts: list[float], value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _grow(rows: DataFrame, steps: list[tuple[str, list[float]]]) -> Condition | None:
    """The condition that adds most to a rule, from one histogram of the rows inside it."""
    counts = rows.select("good", F.posexplode("slots").alias("feature", "slot")) \
        .groupBy("feature", "slot").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("good").cast("int")).alias("good"))
    histogram = {(r["feature"], r["slot"]): (r["rows"] - r["good"], r["good"]) for r in counts.collect()}
    options = []
    for i, (name, cuts) in enumerate(steps):
        slots = [histogram.get((i, k), (0, 0)) for k in range(len(cuts) + 1)]
        bad_all, good_all = map(sum, zip(*slots))
        bad = good = 0
        for k, cut in enumerate(cuts):
            bad, good = bad + slots[k][0], good + slots[k][1]
            options.append((_gain(bad, good, bad_all, good_all), name, False, cut))
            options.append((_gain(bad_all - bad, good_all - good, bad_all, good_all), name, True, cut))
    best = max(options)
    if best[0] <= 1e-9:
        return None
    # Thresholds that tie lie in a gap between bad and good texts: take its middle.
    ties = [cut for *same, cut in options if same == list(best[:3])]
    return Condition(best[1], best[2], (min(ties) + max(ties)) / 2)


def learn(labelled: DataFrame) -> list[Rule]:
    """Rules for bad texts, in order, from rows with ``stats`` and ``good`` (boolean)."""
    rows = cut_lineage(labelled.select(
        "good", (F.pmod(F.xxhash64("stats"), F.lit(3)) == 0).alias("aside"),
        *(feature(name).alias(f"f{i}") for i, name in enumerate(FEATURES))))
    shares = [k / THRESHOLDS for k in range(THRESHOLDS + 1)]
    quantiles = [F.percentile_approx(F.when(~F.col("good") == bad, F.col(f"f{i}")), shares, 1000)
                 for i in range(len(FEATURES)) for bad in (True, False)]
    cuts = rows.agg(*quantiles).first()
    if None in tuple(cuts):
        return []
    steps = [(name, sorted({*cuts[2 * i], *cuts[2 * i + 1]})) for i, name in enumerate(FEATURES)]
    # A value's slot is the number of thresholds below it.
    slots = F.array(*(_below(found, F.col(f"f{i}")) for i, (_, found) in enumerate(steps)))
    left = cut_lineage(rows.select("*", slots.alias("slots")))
    value = lambda name: F.col(f"f{list(FEATURES).index(name)}")
    rules: list[Rule] = []
    while True:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition = _grow(left.where(~F.col("aside") & holds(rule, value)), steps)
            if not condition:
                break
            rule += (condition,)
        if not rule:
            break
        # Prune: keep the beginning of the rule that does best on the rows set aside.
        starts = [rule[:k + 1] for k in range(len(rule))]
        counts = left.where("aside").agg(*(F.count_if(holds(start, value) & (F.col("good") == good))
                                           for start in starts for good in (False, True))).first()
        covered = [(counts[2 * k], counts[2 * k + 1]) for k in range(len(starts))]
        k = max(range(len(starts)), key=lambda k: (covered[k][0] - covered[k][1]) / (sum(covered[k]) + 1))
        if covered[k][0] < MIN_COVERED or covered[k][0] < PRECISION * sum(covered[k]):
            break
        rules.append(starts[k])
        left = left.where(~holds(starts[k], value))
    return rules


def holds(rule: Rule, value: Callable[[str], Column] = feature) -> Column:
    """Whether all conditions of a rule hold."""
    return reduce(Column.__and__, (c.on(value(c.feature)) for c in rule), F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The decision list over ``stats``: the number of the first rule that holds, from 1, or 0."""
    first = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(holds(rule), number).otherwise(first)
    return first


def base_failed() -> Column:
    """The fixed checks: too few words, or too many of them repeated."""
    return (F.col("stats.n_words") < MIN_WORDS) | \
        (100 * F.col("stats.n_repeat_words") > MAX_REPEATED * F.col("stats.n_words"))


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``quality`` (1 is good)."""
    chosen = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 1).alias("good")) \
        .orderBy(F.xxhash64("doc_id")).limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return learn(with_statistics(sample).where(~base_failed()))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``stats`` and ``kept``: neither the fixed checks nor a rule rejects the text."""
    return with_statistics(docs).withColumn("kept", ~base_failed() & (verdict(rules) == 0))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rules = learn_from_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(docs, rules).select(
        "doc_id", *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed().alias("base_failed"), "kept")
