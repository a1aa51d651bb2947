"""SimHash near-duplicate detection with Golay-code keys.

A fingerprint bit tells whether most shingle hashes of a text have that bit.
Fingerprints that differ in at most two bits are linked, and every document
gets the smallest document id that its links reach.

Candidates come from the perfect Golay code, which assigns each 23-bit word to
exactly one of 4096 codewords.  A fingerprint is cut into three segments.  Two
differing bits leave at least one segment untouched, and for the next segment
the words one bit away from either fingerprint have a common codeword.  The
untouched segment and such a codeword index form a key, of which a fingerprint
has at most eighteen.  Fingerprints that share no key have no link.  Links of
the others are checked on points one bit away: two fingerprints differ in at
most two bits exactly if they share such a point, so each point links its
fingerprints to the smallest of them, and no pairs within a group are formed.

Defined results: texts without words (null, empty, only white space) have
fingerprint zero and are linked like any other; repeated rows stay rows; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .components import connected_components

SEED = 42
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hash64, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), 65_536):
        hashes = np.array([hash64(line[a:b], SEED) for a, b in zip(starts[i:i + 65_536], ends[i:i + 65_536])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


@lru_cache(maxsize=1)
def golay_index() -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word."""
    words = np.zeros(4096, dtype=np.int32)
    for bit in range(12):
        words[np.arange(4096) >> bit & 1 == 1] ^= GOLAY_GENERATOR << bit
    nearest = np.empty(1 << 23, dtype=np.int16)
    for errors in range(4):
        for places in combinations(range(23), errors):
            nearest[words ^ sum(1 << p for p in places)] = np.arange(4096)
    return nearest


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: an exact segment with each codeword index near the next segment."""
    values = [(prints >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    flips = np.array([0, *(1 << b for b in range(23))])
    rows, keys = [], []
    for i, exact in enumerate(values):
        near = np.sort(golay_index()[values[(i + 1) % 3][:, None] ^ flips], axis=1)
        new = np.hstack([np.ones((len(near), 1), dtype=bool), near[:, 1:] != near[:, :-1]])
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 34) + (exact[row] << 12) + near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            rows, keys = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "print"])

    return prints.mapInArrow(run, "key long, print long")


def near_links(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints ``print`` at most two bits apart."""
    keyed = _keyed(prints)
    shared = (keyed.groupBy("key").agg(F.min("print").alias("low"), F.max("print").alias("high"))
              .where("low < high").select("key"))
    candidates = keyed.join(shared, "key", "left_semi").select("print").distinct().checkpoint()
    points = candidates.select("print", F.explode(F.expr(
        "transform(sequence(-1, 63), i -> if(i < 0, print, print ^ shiftleft(1L, i)))")).alias("point"))
    hubs = (points.groupBy("point").agg(F.min("print").alias("b"), F.max("print").alias("high"))
            .where("b < high").select("point", "b"))
    return (points.join(hubs, "point").select(F.col("print").alias("a"), "b").where("a <> b").distinct()
            .where(F.bit_count(F.expr("a ^ b")) <= MAX_BITS))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, print, component_id)`` for every row: its fingerprint and the smallest id reachable by links."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"Golay keys find up to {MAX_BITS} differing bits")
    checkpoint_dir(documents.sparkSession)
    hashed = documents.select(F.col(doc_id).alias("doc_id"),
                              fingerprint_column(F.col(text), shingle).alias("print")).checkpoint()
    prints = hashed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    links = near_links(prints.select("print"))
    if max_bits < MAX_BITS:
        links = _closer_links(prints.select("print"), max_bits)
    components = connected_components(links).withColumnRenamed("node", "print")
    reached = prints.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = reached.join(smallest, "component").select("print", "component_id")
    return hashed.join(classes, "print").select("doc_id", "print", "component_id")


def _closer_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links at no more than one differing bit: a fingerprint and its flips meet directly."""
    if not max_bits:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where("false")
    flips = prints.select(F.col("print").alias("a"), F.explode(F.expr(
        "transform(sequence(0, 63), i -> print ^ shiftleft(1L, i))")).alias("b"))
    return flips.join(prints.select(F.col("print").alias("b")), "b").select("a", "b")
