"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

Texts are cut into words, and words into pieces by the tokenizer's pattern. Pieces of words
that a task has not met before are encoded together: the symbols of all of them lie in one
flat array, and each round looks up every neighbouring pair by binary search among the
sorted merge pairs and joins the pairs of lowest rank in every piece at once. Known words
come from a table of bounded size. Decoding gathers the bytes of all ids of a batch in one step.

Null and empty texts have no ids. Ids outside the vocabulary, and null ids, decode to
nothing; bytes that are not UTF-8 decode to U+FFFD. An existing column named like the
result is replaced.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandscope.llm.arrays import take_runs

# How byte-level tokenizers split a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Where white space stands alone, pieces never cross the place before a space or around a
# line feed, so such texts are cut there quickly; this finds the texts with longer runs.
LONGER_SPACE = r"[ \n]\s|\s[ \n]|\x00"

# The table of known strings starts anew when it holds so many strings or ids.
TABLE_STRINGS = 500_000
TABLE_IDS = 5_000_000

# Texts are digested in runs of about so many letters.
RUN_LETTERS = 2_000_000

_NONE = np.iinfo(np.int32).max


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 stands for itself, the other bytes take the code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Bpe:
    """Vocabulary and merges of a byte-level tokenizer file, with a table of known pieces."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.split = regex.compile(PIECES).findall
        self.longer_space = re.compile(LONGER_SPACE).search
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, longest_first)) + ")") if self.specials else None

        self.first_ids = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int32)
        self.merged_ids = np.array([vocab[a + b] for a, b in pairs], np.int32)

        values = {letter: b for b, letter in letters.items()}
        contents = {i: bytes(values[c] for c in token) for token, i in vocab.items()}
        contents |= {i: token.encode() for token, i in self.specials.items()}
        size = max(contents) + 1
        self.id_lengths = np.array([len(contents.get(i, b"")) for i in range(size)], np.int64)
        self.id_starts = np.cumsum(self.id_lengths) - self.id_lengths
        self.id_bytes = np.frombuffer(b"".join(contents.get(i, b"") for i in range(size)), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.lengths = self.starts = np.empty(0, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours, by binary search; _NONE if they don't merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == pair, self.pair_ranks[at], _NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pieces one after the other, and how many each piece has."""
        if not pieces:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        ids = self.first_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), [len(p) for p in pieces])
        rank = np.append(self._ranks(ids[:-1], ids[1:]), _NONE)
        rank[:-1][piece[:-1] != piece[1:]] = _NONE
        done_ids, done_piece = [], []
        while len(ids):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            going = lowest != _NONE
            hits = np.flatnonzero(going & (rank == lowest))
            # In a run like "aaa" the same pair overlaps itself: take every other one.
            count = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, count, 0))
            hits = hits[(count - run) % 2 == 0]
            ids[hits] = self.merged_ids[rank[hits]]
            done_ids.append(ids[~going])
            done_piece.append(piece[~going])
            # Only the pairs on either side of a merged symbol are new.
            new = np.zeros(len(ids) + 1, bool)
            new[hits] = True
            keep = going.copy()
            keep[hits + 1] = False
            ids, piece, rank, new = ids[keep], piece[keep], rank[keep], new[:-1][keep]
            again = np.flatnonzero(new | np.append(new[1:], False))
            again = again[again < len(ids) - 1]
            rank[again] = np.where(piece[again] == piece[again + 1],
                                   self._ranks(ids[again], ids[again + 1]), _NONE)
            rank[-1:] = _NONE
        piece = np.concatenate(done_piece)
        order = np.argsort(piece, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(piece, minlength=len(pieces))

    def _learn(self, strings: list[str]) -> None:
        """Add new strings to the table: words of one or more pieces, or special tokens."""
        pieces = [[] if s in self.specials else [s] if s[1:].isalpha() and (s[0] == " " or s[0].isalpha())
                  else self.split(s) for s in strings]
        ids, lengths = self.merge([p.encode("utf-8") for own in pieces for p in own])
        counts = np.array([len(own) for own in pieces])
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        lengths = np.diff(ends, prepend=0)
        special = [i for i, s in enumerate(strings) if s in self.specials]
        ids = np.insert(ids, ends[special], [self.specials[strings[i]] for i in special])
        lengths[special] = 1
        self.known.update(zip(strings, range(len(self.known), len(self.known) + len(strings))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def strings(self, text: str) -> list[str]:
        """The text cut at places that no piece crosses."""
        if self.special_split is not None and any(s in text for s in self.specials):
            parts = self.special_split.split(text)
            return [p for i, part in enumerate(parts)
                    for p in ([part] if i % 2 else self.split(part))]
        if self.longer_space(text):
            return self.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _look_up(self, strings: list[str], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > TABLE_STRINGS or len(self.ids) > TABLE_IDS:
            self._forget()
        at = np.fromiter(map(self.known.get, strings, repeat(-1)), np.int64, len(strings))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            self._learn(list(dict.fromkeys(strings[i] for i in missing)))
            at[missing] = [self.known[strings[i]] for i in missing]
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(sizes)]
        return self.ids[take_runs(self.starts[at], lengths)], np.diff(ends, prepend=0)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        found = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        strings: list[str] = []
        sizes: list[int] = []
        for text in texts:
            own = self.strings(text) if text else []
            strings += own
            sizes.append(len(own))
            if len(strings) > 200_000:
                found.append(self._look_up(strings, sizes))
                strings, sizes = [], []
        if sizes:
            found.append(self._look_up(strings, sizes))
        return np.concatenate([ids for ids, _ in found]), np.concatenate([n for _, n in found])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of runs of ids: ``counts[i]`` ids belong to text i."""
        known = (ids >= 0) & (ids < len(self.id_lengths))
        ids = np.where(known, ids, 0)
        lengths = np.where(known, self.id_lengths[ids], 0)
        data = self.id_bytes[take_runs(self.id_starts[ids], lengths)].tobytes()
        total = np.concatenate([[0], np.cumsum(lengths)])
        cuts = total[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Bpe:
    return Bpe(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, read through Spark so that any storage will do. It has the
    size of a vocabulary, a few megabytes, whatever the corpus."""
    return spark.read.text(path if "://" in path else f"file://{os.path.abspath(path)}",
                           wholetext=True).first()[0]


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the token ids of the whole text, without extra special tokens.

    Strings of special tokens in a text become those tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_definition(df.sparkSession, tokenizer_file))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            flat, counts = bpe.encode(batch.to_pylist())
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))

    return df.withColumn(ids, encoded(F.col(text).cast("string")))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: what the ids stand for, special tokens included."""
    shared = df.sparkSession.sparkContext.broadcast(read_definition(df.sparkSession, tokenizer_file))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            counts = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = batch.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            yield pa.array(bpe.decode(flat, counts), pa.string())

    return df.withColumn(text, decoded(F.col(ids)))


def _runs(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column in runs of about ``RUN_LETTERS`` letters, a longer text alone."""
    run, letters = [], 0
    for value in column:
        run.append(value.as_py())
        letters += len(run[-1] or "")
        if letters > RUN_LETTERS:
            yield run
            run, letters = [], 0
    if run:
        yield run


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each text: digests of its ids, joined by
    commas, and of what these stand for. Texts are encoded and decoded in the same place, a few
    megabytes at a time, and neither ids nor decoded texts leave it."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, tokenizer_file))
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for texts in _runs(batch.column("text")):
                ids, counts = bpe.encode(texts)
                sizes += counts.tolist()
                own = np.split(ids, np.cumsum(counts)[:-1])
                of_ids += [sha(",".join(map(str, one.tolist())).encode()) for one in own]
                of_texts += [sha(text.encode()) for text in bpe.decode(ids, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text, to
    compare two tokenizations of a corpus without keeping either. The tokenizer is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names unless a file is given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
