"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language, manifest, mixing, packing, passages, quality, resampling, secret_scan, sharding, simhash, suffixes, topk, url_rules
from ledgerloom.llm.saved import saved
from ledgerloom.session import prepare
from ledgerloom.sources.tables import read_table

SHARDS = 16


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "documents")


def text_crc32(text: str = "text") -> F.Column:
    """CRC-32 of the UTF-8 bytes; of none for a null text."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards that match the mixture of sources, row counts at most one apart."""
    rows = documents(spark, root).select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        text_crc32().alias("text_crc32"),
    )
    return sharding.interleave_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_table(prepare(spark), root, "embeddings")
    return topk.top_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(documents(spark, root), shingle=3, radius=2)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of 150% of all words takes."""
    sized = saved(documents(spark, root).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-documents")
    fitted = mixing.fit_mixture(sized.withColumnRenamed("doc_id", "key"))
    return mixing.with_copies(sized, fitted, "source", "doc_id", F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(
        packing.token_pieces(documents(spark, root), tokenizer)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
        .withColumn("item", F.monotonically_increasing_id()),
        "pack-pieces",
    )
    return pieces.join(packing.pack(pieces), "item").drop("item")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 20-word passages that an earlier place already holds."""
    return passages.without_repeats(documents(spark, root), window=20).drop("kept")


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    return suffixes.without_repeated_bytes(documents(spark, root), size=400).drop("kept")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    measured = quality.with_statistics(documents(spark, root).select("doc_id", "text"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    sample = quality.with_statistics(quality.sampled(documents(spark, root).select("doc_id", "text")))
    order = quality.measured_order(sample, quality.PROSE_RULES)
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        quality.passes(quality.PROSE_RULES, order, failed).alias("kept"),
    )


def held_out(key: str = "doc_id") -> F.Column:
    """A third of all documents, by their key alone, that no profile is learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, root)
    profiles = language.learn_profiles(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", "text"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def starts_of(part: str, text: str) -> F.Column:
    """Where ``part`` stands in ``text``, from 1, without overlaps."""
    size = F.length(part)
    between = F.split(F.col(text), F.concat(F.lit(r"\Q"), F.col(part), F.lit(r"\E")), -1)
    first = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts"))
    step = lambda done, piece: F.struct((done.next + F.length(piece) + size).alias("next"), F.concat(done.starts, F.array(done.next + F.length(piece))).alias("starts"))
    return F.aggregate(F.slice(between, F.lit(1), F.size(between) - 1), first, step, lambda done: done.starts)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every place of a secret in every document and how sure the forest is."""
    docs = documents(spark, root)
    secrets = secret_scan.scan(docs, path="source")
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("of"))
        .join(secrets, F.col("of") == F.col("text_hash"))
        .select("doc_id", F.explode(starts_of("secret", "text")).alias("start"), F.length("secret").alias("length"), "secret", "score")
    )


URL_RULES = """
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and the verdict of the longest fitting rule for every page; pages without one are allowed."""
    pages = read_table(prepare(spark), root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(f"SELECT * FROM {URL_RULES}")).drop("url")


def draw_benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn by their likeness to the benchmark's texts."""
    docs = documents(spark, root).select("doc_id", "text")
    scores = resampling.scored(docs, read_table(spark, root, "benchmark")).drop("text")
    return resampling.draw(scores).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, and which rows of an altered copy it still vouches for.

    The copy is made up for the check: every third document, by a hash of its
    id, has lost its capitals.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    hashed = documents(spark, root).withColumn("leaf", manifest.row_digest(*fields, F.col("text")))
    claimed = F.when(altered, manifest.row_digest(*fields, url_rules.lower_ascii(F.col("text")))).otherwise(F.col("leaf"))
    return manifest.verified(manifest.build_manifest(hashed.select("doc_id", "lang", "leaf", claimed.alias("claimed"))), "claimed").drop("lang", "claimed")
