"""Jobs of (session, folder of tables) over the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .centroid_clusters import cluster_vectors
from .fill_in_middle import fill_in_middle, restored
from .lm_scoring import score_texts
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_documents, piece_table_of
from .quality_rules import quality_rules
from .sharding import shard_documents
from .shared_passages import remove_shared_passages
from .token_counts import token_counts
from .token_files import read_token_files, write_token_files
from .token_ids import default_vocabulary
from .warc import read_archives, resolve_revisits, write_archives

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048."""
    docs = read_table(spark, root, "documents")
    return piece_table_of(pack_documents(docs, default_vocabulary(WORD_VOCABULARY)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes of every document."""
    return (mix_sources(read_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return (quality_rules(read_table(spark, root, "documents"))
            .select(F.col("doc.doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, then find each document in them."""
    files = write_token_files(read_table(spark, root, "documents"), default_vocabulary(BYTE_VOCABULARY))
    return read_token_files(files)


def counted_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts(read_table(spark, root, "documents"), default_vocabulary(BYTE_VOCABULARY))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes."""
    return (shard_documents(read_table(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    return resolve_revisits(read_archives(write_archives(read_table(spark, root, "pages"))))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates(read_table(spark, root, "documents")).drop("text_key", "root")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a language model of the training part."""
    return score_texts(read_table(spark, root, "documents"))


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one has, and the rest as a digest."""
    return (remove_shared_passages(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, with the digest of its centroid."""
    return (cluster_vectors(read_table(spark, root, "embeddings"))
            .withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256))
            .drop("centroid"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of its new text and of the text restored from it."""
    return (fill_in_middle(read_table(spark, root, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")))
