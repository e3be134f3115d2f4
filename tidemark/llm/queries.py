"""The corpus jobs: each reads its table below a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    collocations,
    exact_dedup,
    infill,
    language,
    near_dedup,
    packing,
    pii,
    quality,
    secrets,
    sentencepieces,
    spans,
    topk,
    urls,
)

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
GOOD_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part by hash that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors of highest inner product for every fiftieth vector."""
    vectors = topk.scaled(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    seen = ~held_out(5, 0)
    model = quality.learn(docs.where(seen), table(spark, folder, "labels").where(seen & (F.col("quality") == 1)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by url rules and its aliases."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the plain kinds, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(spans.count_of("found", k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
        F.sha2(spans.listed_kinds("found", secrets.BASE_KINDS), 256).alias("base_sha256"),
        spans.listed(F.col("found")).alias("spans"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of it that stays."""
    return exact_dedup.copies(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of similar documents and whether it stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in training sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), 1024)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the identifiers, and all spans."""
    found = pii.personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(spans.count_of("spans", k).alias(f"n_{k}") for k in pii.BASE_KINDS),
        F.sha2(spans.listed_kinds("spans", pii.BASE_KINDS), 256).alias("base_sha256"),
        spans.listed(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out(4, 2)).select("text", "lang"))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; returns the length and digests of both."""
    read = bpe.round_trip(F.col("text"), tokenizer("word_bpe_49k.json"))
    return table(spark, folder, "documents").select("doc_id", read.alias("read")).select("doc_id", "read.*")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document in pieces; returns the length and digests of both and of the pieces' places."""
    model = sentencepieces.read_model(tokenizer("piece_bpe_32k.model"))
    read = table(spark, folder, "documents").select("doc_id", sentencepieces.round_trip(F.col("text"), model).alias("read"))
    return read.select("doc_id", "read.*")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and reorders every document for fill-in-middle training, and checks that the text can be rebuilt."""
    docs = table(spark, folder, "documents")
    cut = docs.select("doc_id", infill.fill_in_middle(F.col("text"), F.col("doc_id")).alias("cut"))
    return cut.select(
        "doc_id", F.col("cut.units").alias("n"), "cut.form", "cut.prefix_chars", "cut.middle_chars",
        F.sha2("cut.output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("cut.output"), F.col("cut.form")), 256).alias("restored_sha256"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
