"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stages before it kept.  Its result is written as Parquet and read again as
the next stage's documents.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import language, packing, repeats, secret_scan, simhash
from storepulse.llm.jobs import tokenizer_file
from storepulse.llm.shipping import ship_package
from storepulse.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without any recognisable language; fills in the language where it is missing.

    Where no row has a language to learn from, only texts without a letter go.
    """
    ship_package(spark)
    profiles = language.learn_profiles(docs.where(F.col("lang") != language.UNKNOWN))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("row"), language.predict_language(F.col("text"), profiles).alias("found"))
    return (found.where(F.col("found.lang") != language.UNKNOWN)
            .select(*[F.coalesce("row.lang", "found.lang").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate class: the one with the smallest id, and of several the smallest checksum.

    Rows without an id come last.
    """
    ship_package(spark)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("checksum"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"), "text")
    classes = simhash.near_duplicates(keyed, shingle=3, max_bits=2, doc_id="row")
    found = (classes.groupBy(F.col("doc_id").alias("row"), (F.col("doc_id") != F.col("component_id")).alias("copy")).count()
             .where("copy or count > 1").checkpoint())
    left = keyed.join(found.where("copy"), "row", "left_anti")
    equal = found.where("not copy")
    if not equal.isEmpty():
        left = left.join(equal, "row", "left_anti").union(left.join(equal, "row", "left_semi").dropDuplicates(["row"]))
    return left.select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that a document with a smaller id has; documents of which nothing is left go."""
    ship_package(spark)
    found = repeats.remove_repeats(docs, result="_repeats", as_text=True)
    return with_text(found, F.col("_repeats.kept")).where("trim(text) <> ''").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    ship_package(spark)
    forest = secret_scan.train_forest(secret_scan.labelled_findings(docs))
    return with_text(docs, secret_scan.redact(F.col("text"), forest)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every token piece in sequences of 2048 tokens."""
    ship_package(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replaces the text and, where there is one, the column with its length."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_copy),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder of tables."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
