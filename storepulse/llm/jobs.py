"""One entry point per text-corpus query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet.
Tokenizer files come from the folder named by the environment variable
``TOKENIZER_DIR`` unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, host_rules, language, main_text, neighbours, packing, pii, ranked_search, repeats, secret_scan, simhash,
               whitening)
from .shipping import ship_package

LEARN_FOLDS = 5  # documents are dealt into so many folds by a checksum of their id; the first is held out


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return ship_package(spark).read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizers)
    decoded = bpe.decode(bpe.encode(read(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every token piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = pii.find_personal_data(read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.joined_spans(F.col("base")), 256).alias("base_sha256"),
                        pii.joined_spans(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages that a document with a smaller id has."""
    found = repeats.remove_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, positions and mean score of the credentials in every document, and a digest of the text without them."""
    documents = read(spark, tables_dir, "documents")
    forest = secret_scan.train_forest(secret_scan.labelled_findings(documents))
    found = documents.select("doc_id", "text", secret_scan.find_secrets(F.col("text"), forest).alias("secrets"))
    return found.select("doc_id", F.size("secrets").alias("n_secrets"), "secrets",
                        F.sha2(secret_scan.redact(F.col("text"), forest), 256).alias("redacted_sha256"))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % LEARN_FOLDS == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, tables_dir, "documents")
    profiles = language.learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             language.predict_language(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", main_text.main_text_column(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on its 32 strongest components, one row for each component."""
    rows, fitted = whitening.fit(read(spark, tables_dir, "embeddings"))
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained])
    return (rows.select("vec_id", whitening.whitened(F.col("embedding"), fitted).alias("w"))
            .select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item, to find where benchmark texts have leaked into the corpus."""
    return ranked_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept given its own rules and its host."""
    found = host_rules.judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
    return found.select("doc_id", *[f"counts.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        "base_failed", "kept", "verdict")
