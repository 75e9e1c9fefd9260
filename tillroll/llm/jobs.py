"""The operators of this package applied to a folder of tables, each over the whole of its table.

Every function takes the session and a folder that holds ``documents``,
``embeddings``, ``benchmark``, ``labels`` and ``conversations`` as ``<name>.parquet``. The
tokenizer file comes from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.conversations import chat_texts
from tillroll.llm.credentials import credential_report
from tillroll.llm.forest import near_duplicates
from tillroll.llm.inner_products import largest_inner_products
from tillroll.llm.licences import licence_notices
from tillroll.llm.mixing import mix_sources
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import quality_scores
from tillroll.llm.ranked_search import ranked_documents
from tillroll.llm.similar_texts import similar_documents
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokens import default_tokenizer
from tillroll.llm.whitening import whitened_vectors
from tillroll.session import new_run_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(_read(spark, folder, "documents"), default_tokenizer(), capacity=4096, end_id=1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from ``labels``."""
    return quality_scores(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document."""
    return mix_sources(_read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector."""
    return largest_inner_products(_read(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 90% equal three-word shingles."""
    return similar_documents(_read(spark, folder, "documents"), words=3, percent=90)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(_read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_read(spark, folder, "documents"), default_tokenizer(), path, end_id=2)
    return read_token_files(spark, path)


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return chat_texts(_read(spark, folder, "conversations"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials found in every document."""
    return credential_report(_read(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that fit every benchmark item best."""
    return ranked_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 85% equal three-word shingles, and which one of each group to keep."""
    return near_duplicates(_read(spark, folder, "documents"), words=3, percent=85)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the first four principal components; a deviation beyond 64 bits is null."""
    whitened = whitened_vectors(_read(spark, folder, "embeddings"), components=4, steps=256)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
