"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, data_dir) and returns its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.llm import (
    byte_bpe,
    decontamination,
    embeddings,
    filter_audit,
    language,
    line_dedup,
    ngram_lm,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    whitening,
)
from zonelytics.sources.readers import read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document between 0 and 1, learnt from the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(3, 1))
    scored = quality.score(docs, quality.fit(docs, labels), into="score")
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text kept, for every document."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the share of equal words."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    packed = packing.pack(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of equal counts and equal mixture of sources."""
    sharded = sharding.interleave(read_table(spark, data_dir, "documents"), 40)
    text = F.coalesce("text", F.lit(""))
    return sharded.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the known languages of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    told = language.identify(docs, language.fit(docs.where(~_held_out(4, 2))))
    return told.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the credentials in every document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(*base))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document under trigram counts of the whole corpus."""
    return ngram_lm.score(read_table(spark, data_dir, "documents"), order=3)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near duplicates of every embedding, compared within its label."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's value on the first four principal components, scaled to a variance of one."""
    vectors = read_table(spark, data_dir, "embeddings")
    model, error = whitening.fit(vectors)
    explained = [float(e) for e in model.explained] if model else []
    placed = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                         "deviation", "whitened", F.get(F.lit(explained).cast("array<double>"), "at").alias("explained"),
                         F.lit(error).alias("identity_error"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove at every step of every order, for each source."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks).select("doc_id", "ids")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
