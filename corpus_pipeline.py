"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of tables) and returns a DataFrame that
is written as Parquet and read as the next stage's documents. All but the last return
documents with their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.mixing import mix_sources
from shelfprice.llm.near_duplicates import near_duplicates
from shelfprice.llm.packing import pack_documents
from shelfprice.llm.quality_rules import accepted_documents
from shelfprice.llm.queries import WORD_VOCABULARY
from shelfprice.llm.token_ids import default_vocabulary
from shelfprice.session import scratch_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return accepted_documents(docs)


def _matched(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents as structs ``doc``, joined to choices by document id and text."""
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("_id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"))
    return keyed.join(chosen, F.col("_id").eqNullSafe(F.col("chosen_id")) & (F.col("_key") == F.col("chosen_key")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    classes = near_duplicates(docs)
    first = (classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("root", "class_id")
             .agg(F.min("text_key").alias("chosen_key"))
             .select(F.col("class_id").alias("chosen_id"), "chosen_key"))
    return _matched(docs, first).dropDuplicates(["_id", "_key"]).select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = (mix_sources(docs.withColumn("text", F.coalesce("text", F.lit(""))))
              .groupBy(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
              .agg(F.avg("copies").cast("int").alias("copies")).filter("copies > 0"))
    return (_matched(docs, copies).select("doc", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 that hold all documents."""
    return pack_documents(docs, default_vocabulary(WORD_VOCABULARY))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = scratch_dir(spark, "pipeline")
    for n, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{n}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
