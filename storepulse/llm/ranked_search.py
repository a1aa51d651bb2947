"""Ranked search: the best documents for every item of a query set, by integer term scores.

Documents are read once.  Each is reduced to its length and its occurrences of
the items' terms; lengths and document frequencies of all documents give the
weights.  Then every task scores its documents in blocks.  For an item, the
short posting lists of a block are summed into accumulators (term at a time),
and those are merged like one more bounded list with the long ones (document at
a time): ranges of documents are skipped where the lists that hold them can't
reach the score of the last place.  Bounds are exact, so no document is missed.

Defined results: null and empty texts have no terms and count nowhere, items
without terms have no rows.  Rows with the same item id are one item with the
terms of all.  Repeated documents are ranked each, and rows without a document
id come last among equal scores.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

ITEMS_AT_ONCE = 10_000
BLOCK_POSTINGS = 4_000_000   # a block of documents is scored when it has so many
RANGE = 8_192                # documents merged at a time
SHORT = 64                   # lists of at most one in so many of a block's documents are short
NO_ID = np.iinfo(np.int64).max
# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z have a small form here.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split(b" ") if text else []


def term_counts(text: bytes | None) -> Counter:
    counts = Counter(terms(text))
    del counts[b""]
    return counts


class Best:
    """The best documents of one item so far: highest scores first, equal ones by id."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Posting lists of some documents, with the score of every posting and the highest of every list."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, found: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        places = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        scores = weights[found] * (1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 20 * norms[places]))
        order = np.argsort(found, kind="stable")
        self.ids, self.places, self.scores = ids, places[order], scores[order]
        self.terms, self.starts = np.unique(found[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def lists(self, item: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The item's posting lists; the short ones summed into one."""
        at, after = (np.searchsorted(self.terms, item, side) for side in ("left", "right"))
        at = at[at < after]  # the terms that the block has
        lists = [(self.places[self.starts[k]:self.ends[k]], self.scores[self.starts[k]:self.ends[k]]) for k in at]
        short = [x for x in lists if len(x[0]) * SHORT <= len(self.ids)]
        if len(short) > 1:
            places, back = np.unique(np.concatenate([x[0] for x in short]), return_inverse=True)
            sums = np.zeros(len(places), np.int64)
            np.add.at(sums, back, np.concatenate([x[1] for x in short]))
            lists = [x for x in lists if len(x[0]) * SHORT > len(self.ids)] + [(places, sums)]
        return lists

    def search(self, item: np.ndarray, best: Best) -> None:
        lists = sorted(self.lists(item), key=lambda x: int(x[1].max()))
        bounds = np.cumsum([int(x[1].max()) for x in lists])  # what a document in only the first lists can reach
        if not lists or bounds[-1] < best.least:
            return
        edges = [np.searchsorted(places, np.arange(0, len(self.ids) + RANGE, RANGE)) for places, _ in lists]
        for k in range(len(edges[0]) - 1):
            least = best.least
            needed = int(np.searchsorted(bounds, least))  # a document must be in one of the lists from here on
            sums = np.zeros(RANGE, np.int64)
            for (places, scores), edge in zip(lists[needed:], edges[needed:]):
                sums[places[edge[k]:edge[k + 1]] - k * RANGE] += scores[edge[k]:edge[k + 1]]
            left = np.flatnonzero(sums)
            for i in range(needed - 1, -1, -1):
                left = left[sums[left] + bounds[i] >= least]
                if not len(left):
                    break
                (places, scores), edge = lists[i], edges[i]
                places, scores = places[edge[k]:edge[k + 1]] - k * RANGE, scores[edge[k]:edge[k + 1]]
                at = np.searchsorted(places, left)
                hit = np.flatnonzero(at < len(places))
                hit = hit[places[at[hit]] == left[hit]]
                sums[left[hit]] += scores[at[hit]]
            left = left[sums[left] >= least]
            if len(left):
                best.offer(sums[left], self.ids[left + k * RANGE])


def occurrences(documents: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Length of every document with terms, and how often it has each term of the vocabulary."""
    def count(batches):
        for batch in batches:
            lengths, found, counts = [], [], []
            for value in batch.column(1).cast(pa.binary()).to_pylist():
                counted = term_counts(value)
                own = counted.keys() & vocabulary.keys()
                lengths.append(counted.total())
                found.append([vocabulary[x] for x in own])
                counts.append([counted[x] for x in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "length", "found", "counts"])

    return (documents.select(F.col(doc_id).cast("long"), text)
            .mapInArrow(count, "doc_id long, length long, found array<int>, counts array<int>").where("length > 0"))


def search(documents: DataFrame, items: DataFrame, most: int = 50, item_id: str = "item_id", doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)`` of the ``most`` best documents of every item, read in blocks of items."""
    checkpoint_dir(documents.sparkSession)
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).where("item_id is not null and text is not null")
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = [search_block(documents, items.where(F.pmod(F.hash("item_id"), F.lit(parts)) == part), most, doc_id, text) for part in range(parts)]
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def search_block(documents: DataFrame, items: DataFrame, most: int, doc_id: str, text: str) -> DataFrame:
    asked: dict[int, set[bytes]] = {}
    for row in items.collect():
        asked.setdefault(row.item_id, set()).update(term_counts(row.text.encode()))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    wanted = {item: np.array(sorted(vocabulary[x] for x in own), np.int32) for item, own in asked.items()}

    postings = occurrences(documents, vocabulary, doc_id, text).checkpoint()
    total, words = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for row in postings.select(F.explode("found").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)

    def rank(batches):
        best = {item: Best(most) for item in wanted}

        def settle(held):
            column = lambda i: pa.concat_arrays([b.column(i) for b in held])
            ids, lengths, found, counts = map(column, range(4))
            block = Block(ids.fill_null(int(NO_ID)).to_numpy(), 50 + 50 * lengths.to_numpy() * total // words, found.value_lengths().to_numpy(),
                          found.flatten().to_numpy(), counts.flatten().to_numpy(), weights)
            for item, own in wanted.items():
                block.search(own, best[item])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= BLOCK_POSTINGS:
                settle(held)
                held, size = [], 0
        if held:
            settle(held)
        for item, x in best.items():
            ids = pa.array(x.ids, mask=x.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x.ids), item)), ids, pa.array(x.scores)], ["item_id", "doc_id", "score"])

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (postings.mapInArrow(rank, "item_id long, doc_id long, score long").withColumn("rank", place).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
