"""Personal data in texts, by rules and weak supervision, in DataFrame functions only.

Four kinds are found by exact patterns: e-mail addresses, IP addresses, payment
cards and international phone numbers.  Looser patterns give more candidates
(national phone numbers, spelled-out e-mail addresses).  On every candidate,
exact or loose, three labelers vote: the form of the match, a gazetteer, and
the words before it.  For each kind, expectation-maximisation estimates from the
counts of vote combinations how reliable each labeler is, and a logistic
classifier learns the resulting labels from the look of the span and of its
surroundings.  Loose candidates that it accepts join the exact ones, which
always stay.

Defined results: null and empty texts have no spans.  Positions count code
points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# The guards before a pattern skip starts within a run of its characters, where no further match can begin.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?=(?:[0-9][\x20-]?){12}[0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PRESENT = {"email": "@", "ip": ".", "card": "", "phone": "+"}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[a-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9.-])",
}
# What the gazetteer knows: common endings of mail domains, private networks, ranges of card issuers, and for
# phones the calling codes of countries after a plus, or else the codes that areas and exchanges can have.
GAZETTEER = {"email": r"(?i)(?:com|org|net|edu|gov|info|io|de|at|ch|fr|es|it|nl|pt|br|mx|ar|uk|eu)$", "ip": r"^(?:10|127|172|192)\.",
             "card": r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6(?:011|5))",
             "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})|\(?0?[2-9][0-9]{1,3}\)?[ .-]?[2-9])"}
# Words that announce contact data or other numbers.
CONTACT_WORDS = r"(?i)(?:phone|tel|call|fax|mobile|contact|mail|write to|reach|card|visa|address|host|server|telefon|correo|appel)"
OTHER_WORDS = r"(?i)(?:isbn|issn|version|order|invoice|serial|part no|section|page|article|figure)"
CONTEXT = 30
MARK, SPARE = "\x01", "\x02"
EM_ROUNDS = 50


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(_digits(value))).otherwise(False)
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches as ``(start, end, value, before)``: the text is cut at marks set around them."""
    parts = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)
    step = lambda found, part: F.struct(
        (found["at"] + F.length(part)).alias("at"), (~found["inside"]).alias("inside"), part.alias("last"),
        F.when(found["inside"], F.concat(found["out"], F.array(F.struct(
            found["at"].alias("start"), (found["at"] + F.length(part)).alias("end"), part.alias("value"),
            F.right(found["last"], F.lit(CONTEXT)).alias("before"))))).otherwise(found["out"]).alias("out"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("last"), none.alias("out"))
    return F.aggregate(parts, start, step, lambda found: found["out"])


def _votes(kind: str, exact: Column, match: Column, loose: bool) -> Column:
    """Votes of the form, gazetteer and context labelers: 1 for personal data, -1 against, 0 undecided.

    Many harmless numbers could be area codes, so an entry in the gazetteer is no vote for a loose candidate.
    """
    context = (F.when(match["before"].rlike(CONTACT_WORDS), 1).when(match["before"].rlike(OTHER_WORDS), -1).otherwise(0))
    return F.array(F.when(exact, 1).otherwise(-1 if kind in ("ip", "card") else 0),
                   F.when(match["value"].rlike(GAZETTEER[kind]), 0 if loose else 1).otherwise(-1), context)


MARKS = 6


def _marks(kind: str, match: Column) -> Column:
    """What the classifier sees of a candidate, each 0 or 1: its gazetteer entry, separators and length, and the words near and next to it."""
    value, before = match["value"], match["before"]
    near = F.right(before, F.lit(12))
    found = (value.rlike(GAZETTEER[kind]), value.rlike(r"[\x20().\[-]"), F.length(_digits(value)) >= 10, near.rlike(CONTACT_WORDS),
             before.rlike(OTHER_WORDS), near.rlike(r"(?i)(?:#|\bno\.?|\bnr\.?|number)\s*:?\s*$"))
    return F.array(*[x.cast("int") for x in found])


def _candidates(text: Column, kind: str, pattern: str, exact: bool) -> Column:
    some = F.contains(text, F.lit(PRESENT[kind])) if exact else text.rlike(pattern)
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,exact:boolean,votes:array<int>,marks:array<int>>>)")
    found = F.transform(_matches(text, pattern), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
        (_valid(kind, m["value"]) if exact else F.lit(False)).alias("exact"),
        _votes(kind, _valid(kind, m["value"]) if exact else F.lit(False), m, not exact).alias("votes"), _marks(kind, m).alias("marks")))
    return F.when(some & text.rlike(pattern), found).otherwise(none)


def reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The chance of personal data for each combination of votes, by expectation-maximisation over their counts."""
    if not counts:
        return {}
    width = len(next(iter(counts)))
    share, right = 0.5, [0.8] * width
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for votes in counts:
            yes, no = share, 1 - share
            for vote, r in zip(votes, right):
                yes *= r if vote > 0 else 1 - r if vote < 0 else 1
                no *= r if vote < 0 else 1 - r if vote > 0 else 1
            chance[votes] = yes / (yes + no)
        # One made-up observation each way keeps the estimates off 0 and 1.
        share = (1 + sum(n * chance[v] for v, n in counts.items())) / (2 + sum(counts.values()))
        for i in range(width):
            cast = [(n, chance[v] if v[i] > 0 else 1 - chance[v]) for v, n in counts.items() if v[i]]
            right[i] = min(0.99, max(0.51, (4 + sum(n * p for n, p in cast)) / (5 + sum(n for n, _ in cast))))
    return chance


def train_classifier(rows: list[tuple[tuple[int, ...], float, int]], rounds: int = 500) -> list[float]:
    """Weights and, last, the intercept of a logistic model of ``(marks, label, count)``."""
    total = max(1, sum(n for _, _, n in rows))
    weights = [0.0] * (MARKS + 1)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for marks, label, n in rows:
            row = (*marks, 1)
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, row)))) - label
            slope = [s + error * x * n / total for s, x in zip(slope, row)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def classifiers(counts: list[tuple[str, tuple[int, ...], tuple[int, ...], int]]) -> dict[str, list[float]]:
    """A classifier for each kind from counts of ``(kind, votes, marks)``, with labels as reliable as the votes of that kind."""
    trained = {}
    for kind in {x[0] for x in counts}:
        own = [x[1:] for x in counts if x[0] == kind]
        votes: dict[tuple[int, ...], int] = {}
        for vote, _, n in own:
            votes[vote] = votes.get(vote, 0) + n
        chance = reliabilities(votes)
        trained[kind] = train_classifier([(marks, chance[vote], n) for vote, marks, n in own])
    return trained


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, base, spans)``: arrays of ``(kind, start, end)``, exact matches only and all accepted ones.

    What reaches Spark's driver is one count for each kind and combination of votes and marks.
    """
    checkpoint_dir(documents.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(doc_id).alias("doc_id"),
                            F.when(F.contains(body, F.lit(MARK)), F.translate(body, MARK, SPARE)).otherwise(body).alias("text"))
    found = rows.select("doc_id", *[_candidates(F.col("text"), k, p, True).alias(f"exact_{k}") for k, p in EXACT.items()],
                        *[_candidates(F.col("text"), k, p, False).alias(f"loose_{k}") for k, p in LOOSE.items()])
    found = found.select("doc_id", F.concat(*[f"exact_{k}" for k in KINDS]).alias("exact"),
                         F.concat(*[f"loose_{k}" for k in LOOSE]).alias("loose")).checkpoint()
    counts = found.select(F.explode(F.concat("exact", "loose")).alias("x")).groupBy("x.kind", "x.votes", "x.marks").count().collect()
    trained = classifiers([(r["kind"], tuple(r["votes"]), tuple(r["marks"]), r["count"]) for r in counts])

    def accepted(x: Column) -> Column:
        score = lambda weights: sum((F.get(x["marks"], F.lit(i)) * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        return F.coalesce(*[F.when(x["kind"] == kind, score(trained[kind]) > 0) for kind in LOOSE if kind in trained], F.lit(False))

    span = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    added = F.transform(F.filter("loose", lambda x: accepted(x) & apart(x)), span)
    base = found.withColumn("base", F.transform(F.filter("exact", lambda x: x["exact"]), span))
    return base.select("doc_id", "base", F.concat("base", added).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, by kind in the order of ``KINDS``, then start, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(
        F.array_position(F.lit(list(KINDS)), x["kind"]).alias("place"), x["start"].alias("start"), x["end"].alias("end"),
        x["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
