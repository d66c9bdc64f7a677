"""From raw documents to packed training sequences, one saved table per stage.

Stages take ``(spark, docs, sf_dir)`` and return a DataFrame.  All but the last
return the columns of ``docs``; each works on everything its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language, mixing, packing, secret_scan, simhash
from ledgerloom.llm.saved import saved
from ledgerloom.session import prepare
from ledgerloom.sources.tables import read_table

LEAST_LIKENESS = 0.2  # prose in a known language scores far higher, even a single sentence


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labelled ones.

    Without any labelled document nothing is known to compare with, and only
    texts without letters go.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs.select(F.struct(*docs.columns).alias("doc"), "text"), profiles)
    return judged.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LIKENESS)).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return simhash.one_per_group(docs, shingle=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts; documents without any stay as they are."""
    path = "source" if "source" in docs.columns else None
    clean = secret_scan.masked(docs, secret_scan.scan(docs, path=path))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mixture of sources asks, from not at all to twice."""
    size = mixing.word_count(F.col("text"))
    fitted = mixing.fit_mixture(saved(docs.select(F.col("doc_id").alias("key"), "source", size.alias("size")), "mix-documents"))
    counted = mixing.with_copies(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "text"), fitted, "source", "doc_id", size)
    return counted.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(packing.token_pieces(docs, tokenizer).withColumn("item", F.monotonically_increasing_id()), "pack-pieces")
    return pieces.join(packing.pack(pieces.select("item", "length")), "item").drop("item")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
