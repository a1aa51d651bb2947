"""Document fingerprints that keep every shingle hash below a fixed threshold.

Shingles are runs of ``SHINGLE`` bytes, so even a sentence has many.  The same
share of all hashes is kept for every text: fingerprints merge by union, and
tell how much of a short text is contained in a much longer one.

Defined results: case and the kind and number of blanks between words don't
count.  A text shorter than a shingle is one shingle.  Where no hash is below the
threshold, the smallest one is kept, so only texts without words (null, empty,
only blanks) have an empty fingerprint.  Two empty fingerprints have likeness 1, an
empty and another one 0.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 16
KEPT_SHARE = 16  # one hash in so many
BYTE_VALUES = np.random.default_rng(42).integers(0, 2 ** 64, 256, dtype=np.uint64)
MULTIPLIER, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def kept_hashes(text: str | None) -> np.ndarray:
    """The sorted 32-bit values of the shingle hashes up to the threshold."""
    data = " ".join((text or "").lower().split()).encode()
    if not data:
        return np.zeros(0, dtype=">u4")
    hashes, width = BYTE_VALUES[np.frombuffer(data.ljust(SHINGLE, b"\0"), np.uint8)], 1
    while width < SHINGLE:  # two neighbouring shingles make one of twice the width
        hashes = (hashes[:-width] ^ hashes[:-width] >> HALF) * MULTIPLIER + hashes[width:]
        width *= 2
    hashes = (hashes ^ hashes >> HALF) * MIXER
    hashes ^= hashes >> HALF
    threshold = np.uint64((2 ** 64 - 1) // KEPT_SHARE)
    kept = hashes[hashes <= threshold] if hashes.min() <= threshold else hashes.min(keepdims=True)
    # The upper bits are much alike in all kept hashes, so the lower ones name them.
    return np.unique(kept & np.uint64(2 ** 32 - 1)).astype(">u4")


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text has."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two texts taken together."""
    return np.union1d(a, b).astype(">u4")


FOUND = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def compare_with_next(documents: DataFrame, edit: Callable[[str, str], str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited version, and its likeness to that version and to the next text.

    ``edit(own, next)`` makes the edited version.  The next text is that of the next smaller id; after the last comes
    the first.  Rows without an id come last, rows with equal ids by their texts; null texts are empty.

    Rows are dealt into blocks by ranges of ids, and the first row of each block also goes to the end of the block
    before it.  One Python pass over every block does the rest.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    bounds = np.sort(documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.002) if parts > 1 else [])

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, ids.fillna(-np.inf), side="right"), dtype="int32")

    blocks = documents.select("doc_id").withColumn("block", block(F.col("doc_id").cast("double"))).groupBy("block")
    firsts = blocks.agg(F.max("doc_id").alias("doc_id")).orderBy("block").collect()
    heads = spark.createDataFrame([(r["doc_id"], firsts[i - 1]["block"]) for i, r in enumerate(firsts)], "head long, before int")
    dealt = (documents.withColumn("block", block(F.col("doc_id").cast("double"))).join(F.broadcast(heads), F.expr("doc_id <=> head"), "left")
             .select("doc_id", "text", F.explode(F.expr("if(before is null, array(struct(block, false as guest)), "
                                                        "array(struct(block, false as guest), struct(before as block, true as guest)))")).alias("way"))
             .select("doc_id", "text", "way.*")
             .repartition(parts, "block").sortWithinPartitions("block", "guest", F.desc_nulls_last("doc_id"), "text"))

    def compare(batches):
        waiting = None
        for batch in batches:
            out = []
            for row_id, own, guest in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "guest"))):
                kept = kept_hashes(own)
                if waiting is not None:
                    last_id, last, last_kept = waiting
                    edited = edit(last, own)
                    edited_kept = kept_hashes(edited)
                    out.append((last_id, len(last), sha256(edited.encode()).hexdigest(), last_kept.tobytes().hex(), edited_kept.tobytes().hex(),
                                containment(last_kept, edited_kept), containment(last_kept, kept)))
                waiting = None if guest else (row_id, own, kept)
            columns = list(zip(*out)) or [[]] * 7
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    return dealt.mapInArrow(compare, FOUND)
