"""Language identification by rank-order profiles.

The most frequent letter groups (one to three letters, with word edges) of the
labelled texts of a language form its profile.  A document gets the language
whose profile is nearest to its own most frequent groups, where every group
counts by how far it is out of place.

Defined results: ``und`` with score 0 for texts without letters (null and empty
ones too) and when there is nothing to learn from.  Ties go to the language
that sorts first.  Rows without a language are never learned from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
PROFILE_SIZE = 300
CHARS_AT_ONCE = 1_000_000

Profiles = dict[str, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point; 0 for what is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], dtype=np.uint64)


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All groups of one to three letters, 21 bits a letter, and how often each occurs."""
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    pairs = letters[:-1] << np.uint64(21) | letters[1:]
    triples = letters[:-2] << np.uint64(42) | pairs[1:]
    return np.unique(np.concatenate([letters[letters > 0], pairs, triples[letters[1:-1] > 0]]), return_counts=True)


def _top(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return groups[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """The most frequent letter groups of each language, over all its texts.

    What reaches Spark's driver is bounded: ``PROFILE_SIZE`` rows a language.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(language: str, texts: list[str]) -> pa.RecordBatch:
            groups, counts = letter_groups("\n".join(texts))
            return pa.RecordBatch.from_arrays([pa.array([language] * len(groups), pa.string()),
                                               pa.array(groups.view(np.int64)), pa.array(counts)],
                                              names=["lang", "letters", "n"])

        waiting, size = defaultdict(list), defaultdict(int)
        for batch in batches:
            for language, body in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                waiting[language].append(body or "")
                size[language] += len(body or "")
                if size[language] > CHARS_AT_ONCE:
                    yield counted(language, waiting.pop(language))
                    size[language] = 0
        for language, texts in waiting.items():
            yield counted(language, texts)

    counts = rows.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters")))
    found = defaultdict(list)
    for row in ranked.where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        found[row["lang"]].append(row["letters"])
    return {language: np.array(letters, dtype=np.uint64) for language, letters in found.items()}


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language with the least out-of-place distance, and 1 less that distance's share of the largest possible."""
    own = _top(*letter_groups(text or ""))
    if not own.any() or not profiles:
        return UNKNOWN, 0.0
    places, best = np.arange(len(own)), (UNKNOWN, -1.0)
    for language, profile in sorted(profiles.items()):
        order = np.argsort(profile)
        at = order[np.searchsorted(profile, own, sorter=order).clip(max=len(profile) - 1)]
        away = np.where(profile[at] == own, np.abs(at - places), PROFILE_SIZE)
        score = 1 - away.sum() / (PROFILE_SIZE * len(own))
        if score > best[1]:
            best = language, float(score)
    return best


def predict_language(text: Column, profiles: Profiles) -> Column:
    """A struct column ``(lang string, score double)`` for a text column.

    It is declared nondeterministic so that a filter on it does not compute it a second time.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest_language(t, profiles) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)
