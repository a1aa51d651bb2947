"""Finding credentials in texts, with a random forest against false positives.

Every long run of key characters is a candidate, and so is every quoted value,
however short, that is assigned to the name of a credential.  The forest judges
it by its length, how often the kind of character changes, how much of it common
identifier words cover, whether it looks like a path, and the words around it.
It learns from labelled findings.  ``name_label`` labels the candidates of a corpus
by other signs than these, the names before them, so the forest also finds keys
that stand alone and passes by plain words assigned to a credential's name.  Only
a value assigned to the name of a password needs no judgement.

Defined results: null and empty texts have no findings.  Without labelled
findings of both kinds there is nothing to learn, and the names alone decide.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}={0,2}(?!\w)")
MAX_LABELLED = 20_000
TREES, DEPTH = 20, 6
AROUND = 40
SHORT = 16  # candidates below this length are no runs but quoted values

# Words that name a credential, and whole words that announce a harmless digest or identifier.
CREDENTIAL = r"token(?!i[sz])|secret(?!ar)|passw|passphrase|pwd|api.?key|auth(?!or(?!i[sz]))|bearer|credential|private|access.?key"
CREDENTIAL_WORDS = re.compile(CREDENTIAL, re.I)
HARMLESS_WORDS = re.compile(r"(?<![a-z])(?:sha-?\d+(?:sum)?|md5(?:sum)?|checksum|digest|commit|revision|uuid|guid|etag|version)s?(?![a-z])", re.I)
# The name that a value is assigned to, unless it names something about the credential; or the scheme before it in a header.
NAME_END = r"[\w.-]*(?<!name)(?<!path)(?<!file)(?<!type)(?<!hint)(?<!help)(?<!url)(?<!uri)[\"'\]]*\s*[=:]>?\s*"
NAMED = re.compile(rf"(?:{CREDENTIAL}){NAME_END}[\"']?$|\b(?:bearer|basic)\s+$", re.I)
PASSWORD = re.compile(rf"(?:passw|passphrase|pwd|secret(?!ar)){NAME_END}[\"']$", re.I)
QUOTED = re.compile(r"[=:]>?\s*(?=([\"'])((?:\\.|(?!\1)[^\\\n])+)\1)")
PLACEHOLDER = re.compile(r"\$?\{.*\}|<.*>|\[.*\]|\*+|%s")
# Words that often make up identifiers in code.
IDENTIFIER_WORDS = ("add", "all", "api", "array", "base", "block", "call", "class", "client", "code", "config", "count", "data",
                    "date", "default", "error", "event", "example", "file", "find", "format", "from", "function", "get", "group",
                    "handler", "http", "index", "info", "item", "key", "line", "list", "load", "local", "main", "manager", "map",
                    "message", "method", "model", "name", "node", "number", "object", "order", "page", "param", "path", "query",
                    "read", "request", "response", "result", "root", "server", "service", "set", "size", "source", "start",
                    "state", "string", "system", "table", "test", "text", "time", "type", "update", "user", "value", "view",
                    "with", "write")
WORDS = re.compile("|".join(sorted(IDENTIFIER_WORDS, key=len, reverse=True)), re.I)

FEATURES = ("length", "changes", "digits", "covered", "path", "harmless", "credential", "named")
JUDGED = 6  # the forest sees so many of them; the others label what it learns from
Forest = list[tuple | float]


def candidates(text: str | None) -> list[tuple[int, int]]:
    """Where values quoted after the name of a credential are, and long runs of key characters outside them, in order."""
    text = text or ""
    quoted = [m.span(2) for m in QUOTED.finditer(text)
              if NAMED.search(text[max(0, m.start(2) - AROUND):m.start(2)]) and not PLACEHOLDER.fullmatch(m[2])]
    found: list[tuple[int, int]] = []
    for start, end in sorted([*quoted, *(m.span() for m in CANDIDATE.finditer(text))], key=lambda x: (x[0], -x[1])):
        if not found or start >= found[-1][1]:
            found.append((start, end))
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """The signs of a candidate, in the order of ``FEATURES``."""
    value, before = text[start:end], text[max(0, start - AROUND):start]
    around = before + " " + text[end:end + AROUND]
    kinds = ["0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-" for c in value]
    return [float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value), kinds.count("0") / len(value),
            sum(map(len, WORDS.findall(value))) / len(value), float(value.count("/") > 1 or "://" in around),
            float(bool(HARMLESS_WORDS.search(around))), float(bool(CREDENTIAL_WORDS.search(before))),
            2.0 if PASSWORD.search(before) else float(bool(NAMED.search(before)))]


def name_label(found: list[float]) -> float | None:
    """1 for what is assigned to the name of a credential, 0 where no such name is near, none in doubt.

    Plain words and numbers are in doubt even after such a name, unless it is that of a password.
    """
    f = dict(zip(FEATURES, found))
    plain = f["digits"] in (0, 1) and (f["changes"] < 0.2 or f["length"] < SHORT) or f["covered"] > 0.5
    if f["named"]:
        return None if f["named"] < 2 and plain else 1.0
    return None if f["credential"] else 0.0


def labelled_findings(documents: DataFrame, text: str = "text", most: int = MAX_LABELLED) -> DataFrame:
    """``(features array<double>, label double)`` of at most ``most`` different candidates of either label."""

    @F.pandas_udf("array<struct<features:array<double>,label:double>>")
    def label(texts: pd.Series) -> pd.Series:
        def certain(body: str | None) -> list[dict]:
            found = (features(body, *span) for span in candidates(body))
            return [{"features": x[:JUDGED], "label": y} for x in found if (y := name_label(x)) is not None]
        return texts.map(certain)

    found = documents.select(F.explode(label(F.col(text))).alias("x")).select("x.*").distinct()
    parts = [found.where(F.col("label") == y).orderBy(F.xxhash64("features"), "features").limit(most) for y in (0.0, 1.0)]
    return parts[0].union(parts[1])


def train_forest(labelled: DataFrame) -> Forest:
    """A random forest as nested ``(feature, threshold, left, right)`` with shares of secrets as leaves."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    rows = labelled.select(array_to_vector("features").alias("features"), "label").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return []
        trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows).trees
    finally:
        rows.unpersist()

    def copied(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            stats = list(node.impurityStats().stats())
            return stats[1] / sum(stats)
        return node.split().featureIndex(), node.split().threshold(), copied(node.leftChild()), copied(node.rightChild())

    return [copied(tree._call_java("rootNode")) for tree in trees]


def secret_score(found: list[float], forest: Forest) -> float:
    """1 for a value named as a password, else the mean share of secrets over the trees; without a forest the name's label."""
    def leaf(node: tuple | float) -> float:
        while isinstance(node, tuple):
            node = node[2] if found[node[0]] <= node[1] else node[3]
        return node
    if found[-1] == 2 or not forest:
        return name_label(found) or 0.0
    return float(np.mean([leaf(tree) for tree in forest]))


def _secrets(text: str | None, forest: Forest) -> list[dict]:
    found = ((*span, secret_score(features(text, *span), forest)) for span in candidates(text))
    return [{"start": a, "end": b, "score": score} for a, b, score in found if score > 0.5]


def find_secrets(text: Column, forest: Forest) -> Column:
    """An array of ``(start, end, score)`` for each candidate of a text that the forest takes for a secret."""

    @F.pandas_udf("array<struct<start:int,end:int,score:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda body: _secrets(body, forest))

    return scan(text)


def redact(text: Column, forest: Forest, mark: str = "[SECRET]") -> Column:
    """The text with each secret that the forest finds replaced by ``mark``."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        def without(body: str | None) -> str | None:
            for x in reversed(_secrets(body, forest)):
                body = body[:x["start"]] + mark + body[x["end"]:]
            return body
        return texts.map(without)

    return replace(text)
