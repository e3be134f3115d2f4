"""Prepares documents for language-model training, from raw texts to packed sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept. All but the last return documents; the last returns where their tokens
lie in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language, near_dedup, packing, pii
from tidemark.llm.queries import table, tokenizer
from tidemark.llm.tables import written

#: Below this probability no language counts as recognised.
RECOGNISED = 0.3


def recognised_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in a language that the corpus names; texts without letters go."""
    found = language.language(F.col("text"), language.learn(docs.select("text", "lang")))
    column = "found " + " ".join(docs.columns)
    known = (F.col(f"`{column}`.lang") != language.UNDETERMINED) & (F.col(f"`{column}`.score") >= RECOGNISED)
    return docs.withColumn(column, found).where(known).drop(column)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.without_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates: 5-word shingles at a similarity of 0.8."""
    return near_dedup.without_near_duplicates(docs, 80)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data in every text."""
    clean = pii.sanitised(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokens of every document into sequences of 1024."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"), 1024)


STAGES = [
    ("language", recognised_languages),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents below ``folder``, each to the files that the one before it wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
