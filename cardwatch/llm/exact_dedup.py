"""Exact duplicates: documents whose texts agree after white space is unified.

Texts are combined in three steps, so a text that fills a third of the corpus
never meets in one task: each task first reduces its own rows to one per
distinct text, equal texts then merge within a bounded number of salted groups,
and the salts' winners merge last. Every step groups by the whole normalised
text; the digest in front only makes comparisons of different texts cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import corpus

SALTS = 64


def normalised(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _digested(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content"))
    return rows.withColumn("text_sha256", F.sha2(F.encode("content", "UTF-8"), 256))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: text_sha256, check, keep_id and group_size.

    ``check`` holds the text's length and a second hash. With the digest it
    leads a document back to its group without moving its text again.
    """
    rows = _digested(docs, id_col, text_col).withColumn("salt", F.spark_partition_id() % salts)
    merged = (rows.groupBy("text_sha256", "content", "salt")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n")))
    winners = (merged.groupBy("text_sha256", "content")
               .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    return winners.select("text_sha256", _check(), "keep_id", "group_size")


def _check() -> Column:
    return F.xxhash64(F.length("content"), "content").alias("check")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stands for its text.

    Returns doc_id, keep_id (the smallest id with that text), group_size, kept
    and text_sha256. A null text counts as empty, and all empty texts are
    copies of each other. Rows that repeat an id are judged row by row and
    counted in group_size. Other columns are ignored, whatever their names.
    """
    groups = copy_groups(docs, id_col, text_col)
    rows = _digested(docs, id_col, text_col).select("doc_id", "text_sha256", _check())
    return (rows.join(groups, ["text_sha256", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """The documents, with all their columns, less every copy but the first.

    Of rows that share both id and text, one stays. A row without an id stays only
    if no copy of it has one. Whole rows take the same three steps as above, so
    nothing has to be joined back.
    """
    content = normalised(F.col(text_col))
    rows = docs.select(F.sha2(F.encode(content, "UTF-8"), 256).alias("digest"), content.alias("content"),
                       (F.spark_partition_id() % salts).alias("salt"),
                       F.struct(F.col(id_col).isNull(), id_col).alias("place"), F.struct("*").alias("row"))
    first = F.min_by("row", "place").alias("row"), F.min("place").alias("place")
    merged = rows.groupBy("digest", "content", "salt").agg(*first)
    return merged.groupBy("digest", "content").agg(*first).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a corpus folder."""
    return exact_copies(corpus(spark, folder))
