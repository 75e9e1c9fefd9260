"""From raw documents to packed training sequences in five stages.

Each stage takes the session, the documents that the one before it kept and
the folder of tables, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.credentials import without_credentials
from tillroll.llm.mixing import mix_sources, take_mix
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import good_documents
from tillroll.llm.similar_texts import similar_documents
from tillroll.llm.tokens import default_tokenizer
from tillroll.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def numbered(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """These columns of every document, with a number of its own as ``doc_id``.

    The steps below tell documents apart by ``doc_id``; with these numbers they
    do so even where the documents' own ids are missing or shared.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), *columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group linked by at least 80% equal five-word shingles."""
    groups = similar_documents(numbered(docs, "text"), words=5, percent=80)
    copies = groups.where("component_id < doc_id").select("doc_id")
    return numbered(docs, F.struct("*").alias("row")).join(copies, "doc_id", "left_anti").select("row.*")


def remove_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the texts by a mark."""
    return without_credentials(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that sources take their share of the corpus."""
    mixed = mix_sources(numbered(docs, "text", "source"))
    return take_mix(numbered(docs, F.struct("*").alias("row")), mixed).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4,096."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_each),
    ("credentials", remove_credentials),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; the packed sequences."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
