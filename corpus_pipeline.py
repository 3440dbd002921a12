"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder) that returns a DataFrame.  The
result is written as Parquet and read again for the next stage.  All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import fertility, line_dedup, packing, secrets, simhash
from stratum.session import new_run_folder


def _beside_text(docs: DataFrame, *columns: str) -> DataFrame:
    """The text and other ``columns`` for an operator, and all but the text in one column named document.

    So no name among the documents' own columns can meet one that the operator adds.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(rest.alias("document"), "text", *columns)


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their own columns in order, the text as it is now."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judged = fertility.judge_quality(_beside_text(docs, "lang"), path)
    return _restored(judged.where("quality.kept"), docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut line runs that earlier documents hold; a document of which nothing is left goes."""
    rest = line_dedup.drop_repeated_runs(_beside_text(docs, "doc_id"))
    kept = rest.where((F.size("dropped_lines") == 0) | F.col("text").rlike(line_dedup.WORD))
    return _restored(kept, docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    A row without an id is kept if no row of its group has one.  Of rows that
    repeat the smallest id, or all lack one, a single row is kept.
    """
    numbered = new_run_folder(spark, "numbered")
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id().alias("row"))
    docs.select(key.alias("key"), F.struct("*").alias("document")).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    groups = simhash.near_duplicates(rows, shingle=3, radius=3, id_column="key", text_column="document.text")
    first = groups.where("key.row = component_id.row").select("key.row")
    return rows.withColumn("row", F.col("key.row")).join(first, "row", "left_semi").select("document.*")


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask every secret in the texts."""
    return _restored(secrets.redact(secrets.find_secrets(_beside_text(docs))), docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenized_pieces(docs, path))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_redaction),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = new_run_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{n}")
        docs = spark.read.parquet(f"{kept}/{n}")
    return docs
