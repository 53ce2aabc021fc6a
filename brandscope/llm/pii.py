"""Personal data: fixed formats first, then identifiers that only their surroundings give away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their format.
They are the seeds of a bootstrap over the whole corpus, together with long random strings, which
may be keys or passwords but count only where a reliable pattern ("token") introduces them. The
words before an identifier induce patterns ("phone", "card no"); patterns and the values they
introduce form a graph. Spark scores it in turns: a pattern is as trustworthy as the share of its
occurrences, in the whole corpus, that introduce trusted values of one kind, and a value is as
trustworthy as the best pattern that introduces it. Patterns that end up reliable then reveal
values in no known format, such as an extension or a masked address.

Candidates are words with a digit or "@". Each pattern that counts must introduce at least
``MIN_SEEDS`` different seeds, however large the corpus is. Their number grows with it, so they
stay in tables; only up to ``AT_ONCE`` reliable ones are sent to every task, and more are joined
to the texts that have them.

Null and empty texts have no spans. Positions are code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.llm.arrays import (PUNCTUATION, SubstringHashes, chunks, lower_ascii, mix,
                                   text_bytes, words)
from brandscope.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
SPANS = "array<struct<kind:string,start:int,end:int,formatted:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match can't begin inside a run of digits, as it would have begun with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE = re.compile(r"[^\s]*[0-9@][^\s]*")
# Letters and digits mixed, too long for a word or a number.
_RANDOM = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/=-]{20,}")
_EDGES = "\"'()[]{}<>,;:.!?"
_CONTEXT = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
# Words further back than this many characters aren't part of a pattern.
_REACH = 60

MIN_SEEDS = 5
AT_ONCE = 100_000
RELIABLE = 0.8
TURNS = 3


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def formatted_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four formats, by kind and start. Kinds may overlap each other; matches
    that fail a check (parts of an address over 255, a wrong check digit) are dropped."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text) if text.count(".") > 2 else ():
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def introductions(text: str, start: int) -> list[str]:
    """Patterns before a position: the last word and the last two, with A to Z in lower case
    and without punctuation. Words with digits are no context."""
    first = max(0, start - _REACH)
    before = text[first:start].encode("utf-8", "replace").lower().decode()
    last = [m[0] for m in _CONTEXT.finditer(before) if m.start() or not first][-2:]
    if not last or _DIGIT.search(last[-1]):
        return []
    return last[-1:] if len(last) < 2 or _DIGIT.search(last[0]) else [last[-1], " ".join(last)]


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with a digit or "@", without punctuation at their edges, outside known spans."""
    if not spans and "@" not in text and not _DIGIT.search(text):
        return
    taken = sorted((a, b) for _, a, b in spans)
    i, reach = 0, 0
    for m in _CANDIDATE.finditer(text):
        start = m.end() - len(m[0].lstrip(_EDGES))
        end = start + len(m[0].strip(_EDGES))
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if start < end and reach <= start:
            yield start, end


def _mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """What each text says for the graph: pattern, value introduced, and its kind if known."""
    kind = pa.list_(pa.struct([("pattern", pa.string()), ("value", pa.string()), ("kind", pa.string())]))
    for batch in batches:
        rows = []
        for text in batch.to_pylist():
            spans = formatted_spans(text or "")
            known = [(kind_, a, b) for kind_, a, b in spans]
            known += [(SECRET if _RANDOM.fullmatch(text, a, b) else None, a, b) for a, b in _candidates(text or "", spans)]
            rows.append([{"pattern": p, "value": text[a:b], "kind": k}
                         for k, a, b in known for p in introductions(text, a)])
        yield pa.array(rows, kind)


def _pattern_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes of all words and all pairs of neighbours in a run of texts."""
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, PUNCTUATION)
    word = SubstringHashes(data).of(starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return np.concatenate([word, mix(word[:-1] * np.uint64(3) + word[1:])[text[1:] == text[:-1]]])


def _pattern_hash(patterns: pa.Array) -> pa.Array:
    hashes = [_pattern_hashes(*text_bytes(patterns.slice(i, 1)))[-1] for i in range(len(patterns))]
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def count_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add how often each pattern occurs in the corpus, whatever follows it."""
    hashed = cut_lineage(patterns.withColumn("hash", F.arrow_udf(_pattern_hash, "long")("pattern")))
    # The first 26 bits of a hash choose one of 2**26 marks, whose size doesn't depend on the
    # number of patterns. They sort out most other words before the join.
    marks = hashed.groupBy(F.shiftrightunsigned("hash", 44).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, 38) & 63 as int)))").alias("marks")).toArrow()
    marked = np.zeros(1 << 20, np.uint64)
    marked[marks["at"].to_numpy()] = marks["marks"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in chunks(offsets):
                found = _pattern_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                bit = marked[found >> np.uint64(44)] >> (found >> np.uint64(38) & np.uint64(63))
                hashes, times = np.unique(found[(bit & np.uint64(1)).astype(bool)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "hash long, n long") \
        .groupBy("hash").agg(F.sum("n").alias("occurrences"))
    return hashed.join(counts, "hash").drop("hash")


def learn_patterns(docs: DataFrame) -> DataFrame:
    """Reliable patterns of the corpus and the kind of identifier that each introduces:
    ``pattern, means``."""
    mentions = F.arrow_udf(_mentions, "array<struct<pattern:string,value:string,kind:string>>")
    edges = cut_lineage(docs.select(F.explode(mentions(F.col("text").cast("string"))).alias("m"))
                        .groupBy("m.pattern", "m.value", "m.kind").agg(F.count(F.lit(1)).alias("times")))
    seeds = edges.where("kind IS NOT NULL")
    # A pattern stands for the kind of most of its seeds.
    meaning = cut_lineage(seeds.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
                          .where(F.col("seeds") >= MIN_SEEDS).groupBy("pattern")
                          .agg(F.max(F.struct("seeds", "kind"))["kind"].alias("means")))
    if meaning.isEmpty():
        return meaning
    edges = cut_lineage(edges.join(count_patterns(docs, meaning), "pattern"))
    seed_trust = F.when(F.col("kind").isNotNull(), (F.col("kind") == F.col("means")).cast("double"))
    reliability = (F.sum(F.col("trust") * F.col("times")) / F.first("occurrences")).alias("reliability")
    patterns = edges.withColumn("trust", F.coalesce(seed_trust, F.lit(0.0))) \
        .groupBy("pattern", "means").agg(reliability)
    for _ in range(TURNS):
        values = edges.where("kind IS NULL").join(patterns, ["pattern", "means"]) \
            .groupBy("value", "means").agg(F.max("reliability").alias("best"))
        patterns = cut_lineage(edges.join(values, ["value", "means"], "left")
                               .withColumn("trust", F.coalesce(seed_trust, "best", F.lit(0.0)))
                               .groupBy("pattern", "means").agg(reliability))
    return patterns.where(F.col("reliability") >= RELIABLE).select("pattern", "means")


def all_spans(text: str, patterns: dict[str, str]) -> list[tuple[str, int, int, bool]]:
    """Formatted spans and those that a pattern introduces, by kind and start."""
    formatted = formatted_spans(text)
    found = [(*span, True) for span in formatted]
    if patterns:
        for start, end in _candidates(text, formatted):
            kind = next((patterns[p] for p in introductions(text, start) if p in patterns), None)
            if kind:
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: ((*KINDS, SECRET).index(s[0]), s[1]))


def _with_patterns(docs: DataFrame, column: str, work: Callable[[str | None, dict[str, str]], object],
                   kind: str, arrow: pa.DataType, at_once: int) -> DataFrame:
    """Set a column to what ``work`` makes of each text and the reliable patterns in it."""
    patterns, text = learn_patterns(docs), F.col("text").cast("string")
    few = patterns.limit(at_once + 1).collect()
    joined = len(few) > at_once
    shared = docs.sparkSession.sparkContext.broadcast({} if joined else {row["pattern"]: row["means"] for row in few})

    @F.arrow_udf(kind)
    def worked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, own in batches:
            yield pa.array([work(text, dict(known) if known else shared.value)
                            for text, known in zip(texts.to_pylist(), own.to_pylist())], arrow)

    if not joined:
        return docs.withColumn(column, worked(text, F.lit(None).cast("map<string,string>")))
    # Texts with the same hash get the patterns of all of them, which changes no result.
    introduced = F.arrow_udf(_introduced, "array<string>")
    known = docs.select(F.xxhash64(text).alias("_text"), F.explode(introduced(text)).alias("pattern")).distinct() \
        .join(patterns, "pattern").groupBy("_text") \
        .agg(F.map_from_entries(F.collect_list(F.struct("pattern", "means"))).alias("_known"))
    return docs.withColumn("_text", F.xxhash64(text)).join(known, "_text", "left") \
        .withColumn(column, worked(text, "_known")).drop("_text", "_known")


def _introduced(texts: pa.Array) -> pa.Array:
    """The patterns before each text's candidates."""
    return pa.array([list({p for start, _ in _candidates(text or "", formatted_spans(text or ""))
                           for p in introductions(text, start)}) for text in texts.to_pylist()], pa.list_(pa.string()))


def find_spans(docs: DataFrame, column: str = "spans", at_once: int = AT_ONCE) -> DataFrame:
    """Add the spans of personal data in each whole text: kind, start, end, and whether the
    format alone shows it."""
    def spans(text: str | None, patterns: dict[str, str]) -> list[dict]:
        return [dict(zip(("kind", "start", "end", "formatted"), span)) for span in all_spans(text or "", patterns)]

    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                ("end", pa.int32()), ("formatted", pa.bool_())]))
    return _with_patterns(docs, column, spans, SPANS, arrow, at_once)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redacted(docs: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind."""
    def clean(text: str | None, patterns: dict[str, str]) -> str | None:
        return None if text is None else redact(text, all_spans(text, patterns))

    return _with_patterns(docs, "text", clean, "string", pa.string(), at_once).select(*docs.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how much personal data of each format it has, and where all of it is."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    formatted = F.filter("spans", lambda s: s["formatted"])
    kinds = F.transform(formatted, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_spans(docs).select("doc_id", *counts, F.sha2(_joined(formatted).cast("binary"), 256)
                                   .alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
