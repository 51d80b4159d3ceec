"""From raw documents to training sequences: filter, identify, deduplicate and pack.

Each stage takes (spark, docs, data_dir) and returns a table that is written
and read again before the next stage.  Null texts count as empty, extra columns
stay up to the last stage, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.language_id import identify_language, train_language_model
from shopsight.llm.packing import pack_documents
from shopsight.llm.paragraphs import repeated_passages, without_passages
from shopsight.llm.quality_gam import quality_scores, train_quality_model
from shopsight.llm.simhash import one_per_component
from shopsight.llm.tables import stored
from shopsight.llm.tokens import tokenizer_path
from shopsight.sources.storage import table_path

#: Bytes after which a task hands over a batch of rows to Python.  Spark's own limits allow for 64 MB of whole texts at once.
BATCH_BYTES = 2 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with a session setting that keeps the memory of its tasks small, however long the texts are."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        # The result is computed after the stage has returned, so the setting stays.
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels table, scores at 0.5 or more."""
    model = train_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality_scores(docs, model).where("score >= 0.5").select("row.*")


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the corpus, identified with a probability of 0.5 or more.

    Texts without a letter go, and so do those in languages that no document is labelled with.
    """
    found = docs.select(F.struct(*docs.columns).alias("row"), identify_language(train_language_model(docs)).alias("found"))
    return found.where("found.familiar and found.score >= 0.5").select("row.*")


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, null ids last."""
    return one_per_component(docs, shingle=3, max_bits=3)


@in_small_batches
def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    return without_passages(docs, repeated_passages(docs))


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written to the shared folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
