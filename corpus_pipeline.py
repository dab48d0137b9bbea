"""Prepare a document corpus for training: five stages, each a table of its own.

Every stage takes the documents that the one before it kept. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import exact_dedup, language_id, mixing, ngram_join, word_bpe
from cardwatch.llm.tables import corpus, stored


def recognise_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any recognisable language, such as those without letters."""
    return language_id.keep_recognised(docs, language_id.learn_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return ngram_join.keep_one_of_each_group(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as a mix of mostly clean text needs them."""
    return mixing.mixed(docs, mixing.domains(corpus(spark, folder, "labels")), mixing.TARGETS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return word_bpe.encode(docs, word_bpe.default_tokenizer()).drop("text", "n_chars")


STAGES = [
    ("language", recognise_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = corpus(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
