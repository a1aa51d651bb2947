"""Packing token pieces of documents into as few fixed-size sequences as possible.

Only the histogram of piece lengths is planned on Spark's driver; it has at
most one entry per length up to the capacity.  The plan solves the
configuration linear program (how many sequences of each combination of
lengths cover the histogram) by multiplicative weights: a knapsack over all
capacities prices combinations, lengths that are covered already lose weight,
and lagging ones gain.  The fractional answer is rounded down.  The same pricing
goes on with whole sequences for what that leaves, taking only combinations that fill
a sequence almost entirely, and best fit ends it once it wastes no sequence.
Pieces then look up their place by their rank within their length.

Defined results: a null or empty text is one piece holding the end id; an
empty table gives no pieces; equal lengths are interchangeable, so ties go by
document id and piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_dir
from .wordwise import encoder, in_slices

PASSES = 15
LEARNING_RATE = 0.5
LEAST_WASTE = 0.0005      # share of a sequence that may stay empty at first
RANKED_TOGETHER = 10_000

Pattern = tuple[int, ...]


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's ids and end id, cut only beyond ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, piece int, start long, length long, ids binary"
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [ids + end for ids in encoder(tokenizer_file, False).encode(batch["text"].to_pylist())]
            cuts = [(row, i) for row, ids in enumerate(found) for i in range(0, len(ids), width)]
            ids = [found[row][i:i + width] for row, i in cuts]
            starts = np.array([i // 4 for _, i in cuts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array([row for row, _ in cuts], pa.int64())),
                 pa.array((starts // capacity).astype(np.int32)), pa.array(starts),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(run, schema)


def _knapsack(worth: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity, a length of the most worthy filling and the room that filling takes (both 0: none)."""
    best, length, room = np.zeros(capacity + 1), *np.zeros((2, capacity + 1), dtype=np.int64)
    for size in range(1, capacity + 1):
        total = worth[1:size + 1] + best[size - 1::-1]
        i = int(total.argmax())
        better = total[i] > best[size - 1]
        best[size] = total[i] if better else best[size - 1]
        length[size], room[size] = (i + 1, size) if better else (length[size - 1], room[size - 1])
    return length, room


def _filled(first: int, length: np.ndarray, room: np.ndarray, capacity: int) -> Pattern:
    """The most worthy combination that holds a piece of length ``first``."""
    pattern, left = [first], int(room[capacity - first])
    while left:
        pattern.append(int(length[left]))
        left = int(room[left - pattern[-1]])
    return tuple(sorted(pattern, reverse=True))


def fractional_cover(histogram: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """Combinations of lengths and how many sequences of each to fill, covering most of the histogram.

    Each pass raises the share of every length to cover.  It prices lengths by
    weight, takes for each lagging length the best combination that holds it as
    far as no other length gets ahead, and so raises the weight of the rest.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    wanted, lacking = np.zeros((2, capacity + 1))
    wanted[lengths] = [histogram[x] for x in lengths.tolist()]
    weight, taken = np.ones(capacity + 1), Counter()
    for _ in range(PASSES):
        lacking += wanted / PASSES
        open_ = lacking > 1e-9 * wanted
        worth = np.where(open_, np.arange(capacity + 1) / capacity * weight, -1.0)
        length, room = _knapsack(worth, capacity)
        for first in lengths[::-1].tolist():
            pattern = _filled(first, length, room, capacity)
            need = Counter(pattern)
            amount = min(lacking[x] / n for x, n in need.items())
            if amount > 0:
                taken[pattern] += amount
                for x, n in need.items():
                    lacking[x] -= n * amount
        weight *= np.exp(LEARNING_RATE * lacking / np.maximum(wanted, 1) * 4)
        weight /= weight.max()
    return taken


def best_fit(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are handled together."""
    open_: dict[int, list[tuple[int, Pattern]]] = {}
    rooms: list[int] = []

    def put(count: int, pattern: Pattern, room: int) -> None:
        if count:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and (at := bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            count, pattern = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            used = min(left, count)
            put(count - used, pattern, room)
            put(used, (*pattern, length), room - length)
            left -= used
        each = capacity // length
        put(left // each, (length,) * each, capacity - each * length)
        if left % each:
            put(1, (length,) * (left % each), capacity - left % each * length)
    packed: Counter[Pattern] = Counter()
    for groups in open_.values():
        for count, pattern in groups:
            packed[pattern] += count
    return packed


def whole_cover(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Combinations for whole sequences, priced like the fractional ones, until best fit wastes none on the rest.

    Longer lengths are worth a little more than their share, so the short ones are left to fill the last gaps.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    left[list(histogram)] = list(histogram.values())
    wanted, weight, packed = np.maximum(left, 1), np.ones(capacity + 1), Counter()
    waste, chance = LEAST_WASTE, np.random.default_rng(0)
    while left.any():
        length, room = _knapsack(np.where(left > 0, (np.arange(capacity + 1) / capacity) ** 1.1 * weight, -1.0), capacity)
        before = packed.total()
        for first in np.flatnonzero(left)[::-1].tolist():
            pattern = _filled(first, length, room, capacity)
            need = Counter(pattern)
            copies = min(-(-int(left[first]) // 2), *(int(left[x]) // n for x, n in need.items()))
            if copies and sum(pattern) >= (1 - waste) * capacity:
                packed[pattern] += copies
                for x, n in need.items():
                    left[x] -= n * copies
        weight *= np.exp(0.2 * left / wanted) * chance.uniform(0.97, 1.03, capacity + 1)  # breaks ties anew
        weight /= weight.max()
        if packed.total() == before:
            rest = {int(x): int(left[x]) for x in np.flatnonzero(left)}
            last = best_fit(rest, capacity)
            if waste > 0.5 or (last.total() - 1) * capacity < sum(x * n for x, n in rest.items()):
                return packed + last
            waste *= 2
    return packed


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """How many sequences to fill with each combination of lengths; together they hold the histogram exactly.

    The fractional answer is rounded twice, once with all its combinations and once with only the full ones, which suits
    many different lengths; the better plan stands.
    """
    cover = sorted(fractional_cover(histogram, capacity).items(), key=lambda x: (-x[1], x[0]))

    def rounded(least: float) -> Counter[Pattern]:
        left, packed = Counter(histogram), Counter()
        for pattern, amount in cover:
            need = Counter(pattern)
            copies = min(int(amount), *(left[x] // n for x, n in need.items()))
            if copies and sum(pattern) >= least:
                packed[pattern] += copies
                left.subtract({x: n * copies for x, n in need.items()})
        return packed + whole_cover(+left, capacity)

    return min(rounded(0), rounded((1 - LEAST_WASTE) * capacity), key=lambda x: x.total())


def _places(plan: Counter[Pattern]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, its runs: first rank, first sequence, pieces in each sequence, and their first offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for pattern, copies in plan.items():
        offset = 0
        for length, each in Counter(pattern).items():
            runs.setdefault(length, []).append((ranks[length], sequence, each, offset))
            ranks[length] += each * copies
            offset += each * length
        sequence += copies
    return {length: tuple(np.array(x, dtype=np.int64).T) for length, x in runs.items()}


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity``; it is read several
    times, so hand over a written or checkpointed table.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not histogram:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = _places(plan_sequences(histogram, capacity))
    # A very common length is ranked in several groups, whose sizes then give each group its first rank.
    groups = spark.createDataFrame([(n, 1 + c // RANKED_TOGETHER) for n, c in histogram.items()], "length long, groups long")
    dealt = (pieces.join(F.broadcast(groups), "length")
             .withColumn("group", F.pmod(F.xxhash64(*order), F.col("groups"))).drop("groups"))
    sizes = dealt.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)))
              .join(firsts, ["length", "group"]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.zeros((2, len(lengths)), dtype=np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            first, sequence, each, offset = places[length]
            rank = ranks.to_numpy()[rows]
            run = np.searchsorted(first, rank, side="right") - 1
            copy, nth = np.divmod(rank - first[run], each[run])
            found[:, rows] = sequence[run] + copy, offset[run] + nth * length
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    return (ranked.withColumn("at", place("length", F.col("first") + F.col("rank") - 1))
            .select(*pieces.columns, "at.sequence_id", "at.offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document."""
    checkpoint_dir(documents.sparkSession)
    pieces = (token_pieces(documents, tokenizer_file, capacity, end_id, doc_id, text)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint())
    return pack(pieces, capacity)
