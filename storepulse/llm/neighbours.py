"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

The vectors of a block are hashed to long bit strings, one for each tree, and a
tree is their sorted array.  A query descends every tree to the rows with the
longest common prefix, then ascends all trees together, one bit at a time, to
gather more.  It stops at the prefix length at which a vector as near as its
current k-th match would have been met with the wanted probability, so near
matches end a search early and spread-out vectors are searched widely.

Blocks bound memory: vectors are dealt into blocks, queries into groups, and
every group of queries visits every block.

Defined results: vectors that are null, empty, zero, or hold null or non-finite
numbers take no part.  Only vectors of equal length are compared.  Equal
cosines go by smaller id.  A query with fewer candidates than ``k`` gets them
all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREES = 32
BITS = 24
RECALL = 0.97
ROWS_IN_BLOCK = 25_000
QUERIES_IN_GROUP = 4_096
USABLE = ("size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity')) "
          "and exists(vector, x -> x <> 0)")


class PrefixForest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.planes = np.random.default_rng(11).standard_normal((vectors.shape[1], TREES * BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors @ self.planes > 0).reshape(-1, TREES, BITS)
        return (signs @ (1 << np.arange(BITS)[::-1])).T

    def _ranges(self, string: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """In each tree, the part of the array that shares the first ``depth`` bits."""
        low = string >> BITS - depth << BITS - depth
        high = low + (1 << BITS - depth)
        return (np.array([np.searchsorted(a, x) for a, x in zip(self.sorted, low)]),
                np.array([np.searchsorted(a, x) for a, x in zip(self.sorted, high)]))

    def _cosines(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Summed row by row, so that equal vectors get exactly equal cosines."""
        return (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * np.sqrt((query * query).sum()))

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows met on the way up and their cosines; at least the ``k`` nearest with the wanted probability."""
        string = self._strings(query[None])[:, 0]
        depth = BITS
        while True:
            low, high = self._ranges(string, depth)
            if depth == 0 or (high - low).sum() >= 4 * k * TREES:
                met = np.zeros(len(self.vectors), dtype=bool)
                for tree, a, b in zip(self.order, low, high):
                    met[tree[a:b]] = True
                rows = np.flatnonzero(met)
                cosines = self._cosines(query, rows)
                if depth == 0 or len(rows) >= k and depth <= (enough := self._enough(np.partition(cosines, -k)[-k])):
                    return rows, cosines
                depth = min(depth - 1, enough) if len(rows) >= k else depth - 1
            else:
                depth -= 1

    @staticmethod
    def _enough(cosine: float) -> int:
        """The longest prefix at which the trees together meet a vector this near with probability ``RECALL``."""
        same_bit = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        missed = (1 - same_bit ** np.arange(BITS + 1)) ** TREES
        return int(np.flatnonzero(missed <= 1 - RECALL).max())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest ``vectors`` of each query, leaving out its own id."""
    rows, asked = (df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                   .where(f"id is not null and {USABLE}").withColumn("width", F.size("vector")) for df in (vectors, queries))
    blocks = 1 + rows.count() // ROWS_IN_BLOCK
    groups = 1 + asked.count() // QUERIES_IN_GROUP
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", numbered(groups))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", numbered(blocks))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(group):
            block = block.sort_values("id")
            ids, forest = block["id"].to_numpy(), PrefixForest(np.stack(block["vector"].to_list()))
            for query, numbers in zip(group["id"], group["vector"]):
                # One more than asked for, since the query's own row may be among them.
                met, cosines = forest.search(np.asarray(numbers), min(k + 1, len(ids)))
                met, cosines = met[ids[met] != query], cosines[ids[met] != query]
                best = np.lexsort((ids[met], -cosines))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[met[best]], "score": cosines[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ("width", "block", "part")
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
