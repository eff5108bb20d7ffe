"""Prepare a text corpus for training: identify languages, remove copies, mix and pack.

Every stage takes (spark, docs, folder) and works on all that the one before
has kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import language
from tabulon.llm.exact_dedup import exact_duplicates
from tabulon.llm.mixing import take_mix
from tabulon.llm.packing import pack_documents
from tabulon.llm.simhash import near_duplicates
from tabulon.session import fresh_dir, materialize, numbered, remove_dir, working_dirs

# Ids may be missing or shared, so rows are told apart by a number of their own.
ROW = "_row_number"
# Texts can be long, so tasks hand fewer rows to Python at once than Spark's default of 10,000.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(rows, str(min(BATCH_ROWS, int(spark.conf.get(rows)))))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered documents other than the given ones, without their numbers. The numbers to drop are stored first: a
    short list is then sent to every task, and the texts stay where they are."""
    return rows.join(materialize(dropped.select(ROW), "dropped"), ROW, "left_anti").drop(ROW)


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text has a language, and name it where it isn't known.

    Those without any letters go. Without any known language, the others stay as they are.
    """
    _small_batches(spark)
    model = language.train(numbered(docs, ROW), id_col=ROW)
    if not model.languages:
        return docs.filter(language.has_letters(F.col("text")))
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    found = docs.select(own, language.language_of(model, F.col("text")).alias("found"))
    named = F.coalesce(F.col("document")["lang"], F.col("found"))
    return found.filter(F.col("found") != language.UNDETERMINED).select(
        *[(named if c == "lang" else F.col("document")[c]).alias(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    _small_batches(spark)
    rows = numbered(docs, ROW)
    return _without(rows, exact_duplicates(rows, ROW).filter(~F.col("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, three bits at most."""
    _small_batches(spark)
    rows = numbered(docs, ROW)
    found = near_duplicates(rows, 3, 3, ROW)
    return _without(rows, found.filter(F.col(ROW) != F.col("component_id")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or cutting them."""
    return take_mix(numbered(docs, ROW), ROW).drop(ROW)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the texts into training sequences; one row per document or piece of one, with its text."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again.

    What a stage stores on its way goes once its output is written, and that once the next stage has read it.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with working_dirs(spark):
            stage(spark, docs, folder).write.parquet(path)
        if before:
            remove_dir(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
