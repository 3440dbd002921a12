"""Each operator over a folder of tables, as a function of (spark, folder).

The results carry ids and digests in place of whole texts and token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    co_training, fertility, lexical_search, line_dedup, packing, secrets, sharding, simhash, token_alignment, top_k, window_packing,
    word_bpe,
)


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)


def equal_byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes, with a checksum of its text."""
    sharded = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=24)
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier place holds, and which lines went."""
    return line_dedup.drop_repeated_runs(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    spans = F.col("secrets")
    of_kind = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    strong = F.filter(spans, lambda x: x["kind"].isin(*secrets.STRONG))
    return secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in secrets.STRONG),
        F.sha2(_joined(strong), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def word_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    encoded = word_bpe.encode_column(F.col("text"), _tokenizer("word_bpe_49k.json"))
    return _table(spark, folder, "documents").select("doc_id", encoded.alias("tokens")).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, token fertility and verdict."""
    judged = fertility.judge_quality(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return judged.select("doc_id", "quality.*")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    pieces = packing.tokenized_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return top_k.largest_products(top_k.quantized(_table(spark, folder, "embeddings")), F.col("id") % 50 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from the co-trained classifiers."""
    documents = _table(spark, folder, "documents")
    model = co_training.fit_quality_model(co_training.draw_examples(documents, _table(spark, folder, "labels")), documents)
    return co_training.score_quality(documents, model).select("doc_id", "quality_score", "kept")


def window_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in windows of 1,024 tokens."""
    pieces = packing.tokenized_pieces(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=1024)
    packed = window_packing.pack_windows(pieces.drop("piece"), window=1024)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.stored_index(_table(spark, folder, "documents"))
    return lexical_search.best_documents(index, _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers' tokens share every document's text."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), *paths)
