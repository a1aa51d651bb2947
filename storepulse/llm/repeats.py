"""Removal of long passages that repeat across documents, byte for byte.

A window of ``WINDOW`` bytes is removed where it also starts in a document with
a smaller id.  Suffixes are compared by bucket-pointer refinement: suffixes
that start with the same q-gram share a bucket, and the bucket of a longer
prefix follows from the buckets at two offsets, so a few passes over a text
name all its windows.

Only a few buckets need to meet.  Neighbouring windows share their least
q-gram bucket, and such a run of windows travels as one entry under that
bucket.  Where a smaller document has the same run, all of it repeats.  Where
runs in a bucket differ, they are refined: their windows travel one by one and
are settled in the same way.  Entries move in compressed blocks, sorted and
reduced within each task first, so a passage in many documents is one entry
for each task.

Defined results: null and empty texts, and texts shorter than a window, stay as
they are.  Rows without an id are kept whole and not compared.  Texts with the
same id are compared with those of other ids, not with each other.  Equal rows
get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

WINDOW = 50
Q = 24  # bytes of the q-gram that windows are sorted under
BYTES_IN_BLOCK = 8_000_000  # of text; a task needs about ten times as much memory for a block
BYTES_AT_ONCE = 400_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_IN_BATCH = 4_000_000  # of texts or packed rows that wait in memory on either side of a Python worker
BYTES_REDUCED = 10_000_000
BROADCAST_BYTES = 64_000_000
FAN_OUT = 2048  # packed rows that a piece of work sends out at most
UNPACKED_BYTES = 50_000_000

BYTE_BUCKETS, OTHER_BYTE_BUCKETS = np.random.default_rng(7).integers(0, 2 ** 63, (2, 256), dtype=np.uint64)
FIRST, SECOND = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def _refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer prefixes, from the buckets here and at a later offset."""
    longer = (buckets[:-offset] * FIRST + buckets[offset:]) * SECOND
    return longer ^ longer >> np.uint64(29)


def _windows(data: np.ndarray, byte_buckets: np.ndarray = BYTE_BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the bytes, its own bucket and the least q-gram bucket in it."""
    buckets = byte_buckets[data]
    for offset in (1, 2, 4, 8):
        buckets = _refine(buckets, offset)
    least, size, across = _refine(buckets, Q - 16), 1, WINDOW - Q + 1
    while size < across:
        step = min(size, across - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return _refine(_refine(buckets, 16), WINDOW - 32), least


# An entry is a row of (bucket, run, doc, start, count): ``count`` windows from byte ``start`` on.
# ``doc`` is the id plus 2 ** 63, so that negative ids come first as unsigned numbers.
# Where ids are used for several texts, the upper half of ``start`` tells which text of the id it is.

def _runs(docs: np.ndarray, parts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Entries for the runs of windows under the same q-gram bucket in the given texts."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < WINDOW:
        return np.zeros((5, 0), dtype=np.uint64)
    own, least = _windows(data)
    at = np.arange(len(own))
    doc = np.searchsorted(ends, at, side="right")
    begin = np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])
    start = np.flatnonzero(begin & (at + WINDOW <= ends[doc]))
    stop = np.minimum(np.append(np.flatnonzero(begin), len(own))[np.cumsum(begin)[start]], ends[doc[start]] - WINDOW + 1)
    total = np.concatenate([[0], np.cumsum(own * SECOND ^ own >> np.uint64(31), dtype=np.uint64)]).astype(np.uint64)
    first = np.concatenate([[0], ends])[doc[start]]
    return np.stack([least[start], (total[stop] - total[start]) >> np.uint64(16), docs[doc[start]].astype(np.uint64) ^ np.uint64(2 ** 63),
                     (start - first + (parts[doc[start]] << 32)).astype(np.uint64), (stop - start).astype(np.uint64)])


def _single_windows(doc: int, part: int, text: bytes, asked: np.ndarray) -> np.ndarray:
    """Entries for each of the asked windows ``(start, count)`` of a text.

    Their run is half of a second, independent bucket: 96 bits keep the windows of even 100 TB apart.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    own, other = _windows(data)[0], _windows(data, OTHER_BYTE_BUCKETS)[0]
    start = np.concatenate([np.arange(a, a + n) for a, n in asked.tolist()])
    fill = np.ones((4, len(start)), dtype=np.uint64) * np.array([[0], [doc + 2 ** 63], [0], [1]], dtype=np.uint64)
    fill[0], fill[2] = other[start] >> np.uint64(32), start + (part << 32)
    return np.vstack([own[start], fill])


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Number of the group of equal keys for each row of sorted columns."""
    new = np.zeros(len(keys[0]), dtype=bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _settle(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted entries, which of them repeat in a smaller document, and which share a bucket with other runs."""
    entries = entries[:, np.lexsort((entries[2], entries[1], entries[0]))]
    bucket, run, doc = entries[:3]
    if not len(bucket):
        return entries, np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    same_run, same_bucket = _groups(bucket, run), _groups(bucket)
    repeated = doc > doc[np.flatnonzero(np.diff(same_run, prepend=-1))][same_run]
    smallest = np.minimum.reduceat(doc, np.flatnonzero(np.diff(same_bucket, prepend=-1)))[same_bucket]
    differs = np.zeros(same_bucket[-1] + 1, dtype=bool)
    differs[same_bucket[~repeated & (doc > smallest)]] = True
    return entries, repeated, differs[same_bucket] & ~repeated


def _pack(columns: np.ndarray) -> bytes:
    """Compressed columns, first all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, width: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * width * 8, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, 8, n).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _joined(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents and parts of ``(doc, start, count)`` columns and their ``(start, count)`` spans, with touching ones joined."""
    doc, start, count = entries[:, np.lexsort((entries[1], entries[0]))]
    doc, part, start = doc ^ np.int64(-2 ** 63), start >> 32, start & 0xFFFFFFFF
    apart = _groups(doc, part) << 40  # more than any position
    reached = np.maximum.accumulate(apart + start + count)
    new = np.flatnonzero(np.concatenate([[True], (apart + start)[1:] > reached[:-1]]))
    last = np.append(new[1:], len(doc)) - 1
    return doc[new], part[new], np.stack([start[new], reached[last] - (apart + start)[new]], axis=1)


def _unpack_all(rows: list[dict], kind: int, width: int) -> np.ndarray:
    """The columns of all packed rows of a kind side by side, filled in one by one to save memory."""
    rows = [r for r in rows if r["kind"] == kind]
    out, at = np.empty((width, sum(r["n"] for r in rows)), dtype=np.uint64), 0
    for r in rows:
        out[:, at:at + r["n"]] = _unpack(r["data"], r["n"], width)
        at += r["n"]
    return out


BLOCKS = "block int, kind int, n int, data binary"
ENTRY, REPEATED, ASKED = range(3)


def _blocks(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
        zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int32(), pa.int32(), pa.binary()))], names=["block", "kind", "n", "data"])


def _deal(columns: np.ndarray, kind: int, blocks: int, width: int) -> list[tuple[int, int, int, bytes]]:
    """One packed row for each range of ``width`` blocks; the first column decides on the block."""
    block = (columns[0] % np.uint64(blocks)).astype(np.int64) // width * width
    order = np.argsort(block, kind="stable")
    cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1)) if len(order) else []
    return [(int(block[order[a]]), kind, int(b - a), _pack(columns[:, order[a:b]])) for a, b in zip(cuts[:-1], cuts[1:])]


def _first_width(blocks: int, fan_out: int) -> int:
    """Blocks in each of the at most ``fan_out`` ranges that rows are dealt to first."""
    width = 1
    while blocks > width * fan_out:
        width *= fan_out
    return width


def _to_blocks(sent: DataFrame, blocks: int, fan_out: int) -> DataFrame:
    """Brings packed rows from ranges of blocks to single blocks, in steps.

    Dealt to all blocks at once, the rows would grow with the square of the corpus.  Here each piece of work sends out
    ``fan_out`` rows for each step, and the steps grow with the logarithm of the blocks.  Few blocks need no step.
    """
    def narrower(width: int):
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, size = {}, 0
            for batch in batches:
                for row in batch.to_pylist():
                    columns = _unpack(row["data"], row["n"], 5 if row["kind"] == ENTRY else 3)
                    waiting.setdefault(row["kind"], []).append(columns)
                    size += columns.nbytes
                    if size > UNPACKED_BYTES:
                        yield _blocks([x for kind, found in waiting.items() for x in _deal(np.hstack(found), kind, blocks, width)])
                        waiting, size = {}, 0
            yield _blocks([x for kind, found in waiting.items() for x in _deal(np.hstack(found), kind, blocks, width)])
        return split

    width = _first_width(blocks, fan_out)
    while width > 1:
        piece = F.pmod(F.xxhash64("data"), F.lit(width))  # a range holds the work of as many tasks as it has blocks
        width //= fan_out
        sent = sent.repartition(blocks, "block", piece).mapInArrow(narrower(width), BLOCKS)
    return sent.repartition(blocks, "block")


def _send(parts: Iterator[tuple[np.ndarray, int]], blocks: int, width: int) -> Iterator[pa.RecordBatch]:
    """Deals entries by bucket, after settling among themselves those that are at hand together."""
    def reduced(waiting: list[np.ndarray]) -> pa.RecordBatch:
        together = [np.hstack(waiting)]
        waiting.clear()  # settling copies the entries, so no other copy stays meanwhile
        entries, repeated, _ = _settle(together.pop())
        return _blocks([*_deal(entries[:, ~repeated], ENTRY, blocks, width),
                        *_deal(entries[2:, repeated], REPEATED, blocks, width)])

    waiting, size = [], 0
    for entries, n_bytes in parts:
        waiting.append(entries)
        del entries
        size += n_bytes
        if size > BYTES_REDUCED:
            yield reduced(waiting)
            size = 0
    if waiting:
        yield reduced(waiting)


def _settled(sent: DataFrame, blocks: int, fan_out: int) -> DataFrame:
    """``(doc, part, repeated, asked)``: for each document its packed repeated windows, and those to refine."""
    width = _first_width(blocks, fan_out)

    def by_bucket(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(r["block"] // width * width, REPEATED, r["n"], r["data"]) for r in rows if r["kind"] == REPEATED]
        entries = [_unpack_all(rows, ENTRY, 5)]
        del rows
        found, repeated, asked = _settle(entries.pop())
        out += _deal(found[2:, repeated], REPEATED, blocks, width)
        out += _deal(found[2:, asked], ASKED, blocks, width)
        return pa.Table.from_batches([_blocks(out)])

    def by_document(table: pa.Table) -> pa.Table:
        rows, found = table.to_pylist(), {}
        for kind in (REPEATED, ASKED):
            entries = _unpack_all(rows, kind, 3)
            if entries.size:
                docs, parts, spans = _joined(entries.view(np.int64))
                cuts = np.flatnonzero(np.diff(_groups(docs, parts), prepend=-1))
                for a, b in zip(cuts, [*cuts[1:], len(docs)]):
                    found.setdefault((int(docs[a]), int(parts[a])), {})[kind] = spans[a:b].astype("<i8").tobytes()
        return pa.table({"doc": pa.array([doc for doc, _ in found], pa.int64()), "part": pa.array([part for _, part in found], pa.int64()),
                         "repeated": pa.array([x.get(REPEATED) for x in found.values()], pa.binary()),
                         "asked": pa.array([x.get(ASKED) for x in found.values()], pa.binary())})

    by_buckets = _to_blocks(sent, blocks, fan_out).groupBy("block").applyInArrow(by_bucket, BLOCKS)
    return (_to_blocks(by_buckets, blocks, fan_out).groupBy("block")
            .applyInArrow(by_document, "doc long, part long, repeated binary, asked binary").checkpoint())


def _beside(texts: DataFrame, found: DataFrame, column: str, how: str) -> DataFrame:
    """Joins documents with what was found for them; what fits a checked size is sent to the texts."""
    found = found.where(F.col(column).isNotNull()).select(F.col("doc").alias("_doc"), F.col("part").alias("_doc_part"), F.col(column).alias("_spans"))
    size = found.agg(F.sum(F.octet_length("_spans") + 50)).first()[0] or 0
    return texts.join(F.broadcast(found) if size <= BROADCAST_BYTES else found,
                      (F.col("_key") == F.col("_doc")) & (F.col("_part") == F.col("_doc_part")), how)


def _each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Document ids, parts and texts, about ``BYTES_AT_ONCE`` at a time."""
    docs, parts, texts, size = [], [], [], 0
    for batch in batches:
        for doc, part, text in zip(batch["_key"].to_pylist(), batch["_part"].to_pylist(), batch["_text"].cast(pa.binary()).to_pylist()):
            docs.append(doc)
            parts.append(part)
            texts.append(text)
            size += len(text)
            if size > BYTES_AT_ONCE:
                yield np.array(docs, dtype=np.int64), np.array(parts, dtype=np.int64), texts
                docs, parts, texts, size = [], [], [], 0
    if texts:
        yield np.array(docs, dtype=np.int64), np.array(parts, dtype=np.int64), texts


def repeated_windows(texts: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """``(doc, part, repeated)`` for documents ``(_key long, _part long, _text string)``: packed ``(start, count)`` pairs of windows."""
    spark = texts.sparkSession
    checkpoint_dir(spark)
    total = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BYTES_IN_BLOCK)
    width = _first_width(blocks, fan_out)

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _send(((_runs(docs, parts, found), sum(map(len, found))) for docs, parts, found in _each_text(batches)), blocks, width)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[tuple[np.ndarray, int]]:
            for batch in batches:
                for doc, part, text, asked in zip(*(c.to_pylist() for c in batch.columns)):
                    found = _single_windows(doc, part, text.encode(), np.frombuffer(asked, dtype="<i8").reshape(-1, 2))
                    yield found, 16 * found.shape[1]
        yield from _send(entries(), blocks, width)

    long_enough = texts.where(F.octet_length("_text") >= WINDOW)
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, BYTES_IN_BATCH)  # read when the checkpoints in here are made
    try:
        runs = _settled(long_enough.mapInArrow(send_runs, BLOCKS), blocks, fan_out)
        refined = _settled(_beside(long_enough, runs, "asked", "inner").select("_key", "_part", "_text", "_spans")
                           .mapInArrow(send_windows, BLOCKS), blocks, fan_out)
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return (runs.select("doc", "part", "repeated").union(refined.select("doc", "part", "repeated")).where("repeated is not null")
            .groupBy("doc", "part").agg(F.expr("array_join(collect_list(hex(repeated)), '')").alias("repeated"))
            .select("doc", "part", F.unhex("repeated").alias("repeated")).checkpoint())


def _cut(text: str | None, spans: bytes | None) -> tuple[int, int, int, bytes]:
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    if spans:
        start, count = np.frombuffer(spans, dtype="<i8").reshape(-1, 2).T
        np.add.at(edges, start, 1)
        np.add.at(edges, start + count - 1 + WINDOW, -1)
    removed = np.cumsum(edges[:-1]) > 0
    return (len(data), int(removed.sum()), int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()),
            data[~removed].tobytes())


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", result: str = "repeats",
                   as_text: bool = False, fan_out: int = FAN_OUT) -> DataFrame:
    """``documents`` with a struct column ``result``: ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    With ``as_text`` the kept part is text, without the characters that a cut has split.  ``fan_out`` bounds the rows that
    one piece of work sends out at a time; the result does not depend on it.
    """
    keyed = documents.select(F.struct(*documents.columns).alias("_row"), F.col(doc_id).cast("long").alias("_key"))  # their names can't clash
    body = F.col("_row")[text]
    texts = keyed.select("_key", body.alias("_text")).where("_key is not null and _text is not null")
    mixed = (texts.select("_key", F.xxhash64("_text").alias("h")).groupBy("_key").agg(F.min("h").alias("a"), F.max("h").alias("b"))
             .where("a <> b").select("_key"))
    part = F.lit(0).cast("long") if mixed.isEmpty() else F.xxhash64(body).bitwiseAND(F.lit(0x7FFFFFFF))
    keyed = keyed.withColumn("_part", part)
    found = repeated_windows(keyed.select("_key", "_part", body.alias("_text")).where("_key is not null and _text is not null"), fan_out)

    # Declared nondeterministic below, so that a filter on the result does not cut a second time.
    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([_cut(*x) for x in zip(bodies, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept"])
        return found.assign(kept=found["kept"].map(lambda x: x.decode("utf-8", "ignore"))) if as_text else found

    return (_beside(keyed, found, "repeated", "left").withColumn("_cut", cut.asNondeterministic()(body, F.col("_spans")))
            .select(*[F.col("_row")[c].alias(c) for c in documents.columns if c != result], F.col("_cut").alias(result)))
