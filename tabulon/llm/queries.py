"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes (spark, folder), where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame over all rows and whole texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import language, licenses, quality, secrets
from tabulon.llm.clustering import cluster_vectors
from tabulon.llm.embeddings import near_duplicate_vectors
from tabulon.llm.exact_dedup import exact_duplicates
from tabulon.llm.mixing import mix_sources
from tabulon.llm.packing import pack_documents
from tabulon.llm.pii import find_personal_data, span_text
from tabulon.llm.simhash import near_duplicates
from tabulon.llm.tokens import read_token_files, write_token_files
from tabulon.session import fresh_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """Which fold a row belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def _span_columns(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    kept = F.filter("findings", lambda s: s["kind"].isin(*base))
    kinds = F.transform("findings", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in base]
    counts = [(F.size(kinds) - rest).cast("bigint").alias(f"n_{k}") for k, rest in zip(base, counts, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(kept), 256).alias("base_sha256"), span_text(F.col("findings")).alias("spans")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the place of every span."""
    return _span_columns(find_personal_data(_documents(spark, folder)), ("email", "ip", "card", "phone"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and the place of every span."""
    docs = _documents(spark, folder)
    return _span_columns(secrets.find_secrets(docs, secrets.train(docs)), ("assign", "access", "hex"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence text or carry a licence notice."""
    return licenses.find_licenses(_documents(spark, folder), licenses.known_licenses(spark))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = _documents(spark, folder)
    held_out = _fold("doc_id", 4) == 2
    found = language.identify(docs, language.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    return mix_sources(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; the rest is held out."""
    docs = _documents(spark, folder)
    held_out = _fold("doc_id", 5) == 0
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and which one of each group stays."""
    return exact_duplicates(_documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its group of near copies: three-word shingles, three bits at most."""
    return near_duplicates(_documents(spark, folder), shingle=3, distance=3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequence and position of every document, or of every piece of a long one."""
    return pack_documents(_documents(spark, folder))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of cosine 0.95 or more, and the groups they form."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.95)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the inertia and a digest of its cluster."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    assigned, centroids = cluster_vectors(vectors, "vec_id", "embedding", clusters=16, rounds=3, dimensions=64, scale=64)
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, inertia[k], sum(inertia.values()), digests[k]) for k in sorted(inertia)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per cluster, 16 at most.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to.

    ``tokenizers`` is the folder of tokenizer definitions, the environment's TOKENIZER_DIR by default.
    """
    definition = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "tokens")
    # This tokenizer drops white space and never joins what lies on both sides of it.
    write_token_files(_documents(spark, folder), path, definition, end_id=1, by_word=True)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
