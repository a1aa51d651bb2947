"""Quality rules for documents, judged together with the host that they come from.

Every text is measured and held against simple rules.  The share of failing
documents of each host is drawn towards that of all hosts by a beta prior
fitted to the hosts themselves, so a host with few documents is not judged by
chance.  The verdict on the host then decides about its documents:

* ``BLOCKED``: most of its documents fail; all of them go;
* ``TRUSTED``: hardly any fails; a document may break one rule;
* ``ORDINARY``: a document that breaks any rule goes.

Texts of fewer than ``MIN_WORDS`` words, and those that mostly repeat
themselves, go in any case.  DataFrame functions do all the work.

Defined results: null and empty texts have no words and so are not kept.
Documents without a host are judged as ordinary and count for no host.
Repeated rows count as often as they occur.  Repeated windows of words are
recognised by their 64-bit hashes within one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.base import bounded_broadcast
from ..session import checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
MIN_WORDS, MAX_REPEATED = 50, 0.5
BLOCKED_FROM, TRUSTED_TO = 0.5, 0.02
LEAST_PRIOR = 10  # documents that the prior weighs at least, so that no host is judged by one or two
HOSTS_BROADCAST = 1_000_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside windows that occur at least twice."""
    def covered(windows: Column) -> Column:
        twice = F.filter(windows, lambda x, i: (x["window"] == F.get(windows, i - 1)["window"]) | (x["window"] == F.get(windows, i + 1)["window"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*[x["at"] + i for i in range(WINDOW)])))))

    starts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))
    windows = F.transform(starts, lambda x, i: F.struct(F.xxhash64(x, *[F.get(words, i + k) for k in range(1, WINDOW)]).alias("window"), i.alias("at")))
    return bound(F.sort_array(windows), covered)


def text_counts(text: Column) -> Column:
    """The measures of a text that the rules use, as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(F.translate(x, SPACES, " ")) != "")
    words = bound(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    line_counts = bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    return bound(F.struct(words.alias("words"), line_counts.alias("lines")), lambda x: F.struct(*[value.cast("long").alias(name) for name, value in zip(COUNTS, (
        x["words"]["n"], F.length(F.translate(text, SPACES, "")), without(SYMBOLS), x["lines"]["n"], x["lines"]["n"] - x["lines"]["different"],
        x["words"]["repeated"], F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))))]))


def base_failed(c: Column) -> Column:
    """Too few words, or mostly repeated ones."""
    return (c["n_words"] < MIN_WORDS) | (c["n_repeat_words"] > MAX_REPEATED * c["n_words"])


def broken_rules(c: Column) -> Column:
    """How many of the milder rules a text breaks."""
    rules = (c["n_symbols"] > 0.1 * c["n_words"],                                              # lists of marks, tables, markup
             c["n_dup_lines"] > 0.3 * c["n_lines"] + 1,                                            # boilerplate
             c["n_capitals"] > 0.3 * c["word_chars"],                                          # shouting
             ~(c["word_chars"] / F.greatest(c["n_words"], F.lit(1))).between(3, 12))           # no prose
    return sum(rule.cast("int") for rule in rules)


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``(host, documents, rate, verdict)`` from the ``host`` and ``failed`` of every document.

    The prior has the mean of all documents, and the spread of the hosts' rates beyond what chance explains.
    """
    hosts = (judged.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("documents"), F.count(F.when(F.col("failed"), 1)).alias("failures")).checkpoint())
    mean = hosts.agg(F.try_divide(F.sum("failures"), F.sum("documents"))).first()[0] or 0.0
    chance = mean * (1 - mean)
    spread = hosts.agg(F.avg(F.pow(F.col("failures") / F.col("documents") - mean, 2) - chance / F.col("documents"))).first()[0] or 0.0
    strength = max(chance / spread - 1, LEAST_PRIOR) if spread > 1e-9 else 1e9  # how many documents the prior weighs
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    verdict = F.when(F.col("rate") > BLOCKED_FROM, "BLOCKED").when(F.col("rate") <= TRUSTED_TO, "TRUSTED").otherwise("ORDINARY")
    return hosts.select("host", "documents", rate.alias("rate")).withColumn("verdict", verdict)


def judge_documents(documents: DataFrame, columns: list[str], host: str = "source", text: str = "text") -> DataFrame:
    """The given columns of every document, its ``counts``, ``base_failed``, the ``verdict`` on its host, and ``kept``.

    The measures are written once, as both the hosts and the documents need them.  Verdicts are broadcast up to
    ``HOSTS_BROADCAST`` hosts; beyond, Spark splits the join of a host with very many documents.
    """
    checkpoint_dir(documents.sparkSession)
    row = F.struct(*columns).alias("document")
    measured = documents.select(row, F.col(host).alias("host"), text_counts(F.col(text)).alias("counts")).checkpoint()
    counts = F.col("counts")
    judged = measured.withColumns({"base_failed": base_failed(counts), "broken": broken_rules(counts)})
    verdicts = host_verdicts(judged.select("host", (F.col("base_failed") | (F.col("broken") > 0)).alias("failed")))
    allowed = F.when(F.col("verdict") == "BLOCKED", -1).when(F.col("verdict") == "TRUSTED", 1).otherwise(0)
    return (judged.join(bounded_broadcast(verdicts.select("host", "verdict"), HOSTS_BROADCAST), "host", "left")
            .select("document.*", "counts", "base_failed", F.coalesce("verdict", F.lit("ORDINARY")).alias("verdict"),
                    (~F.col("base_failed") & (F.col("broken") <= allowed)).alias("kept")))
