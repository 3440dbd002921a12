"""Removal of line runs that repeat earlier text, by winnowing over line hashes.

A run is a sequence of lines with at least ``min_words`` words.  Around every
line, the shortest stretch that reaches ``min_words`` forwards and the shortest
one backwards each elect their line of smallest hash as fingerprint.  Equal
stretches elect the same line, so two copies of a run always share fingerprints.
Only stretches whose fingerprint recurs are compared as a whole; together, the
stretches that match cover each repeated run to both of its ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import new_run_folder

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _lines(text: Column) -> Column:
    """The lines that hold a word, as (at, hash, words); ends of lines are trimmed."""
    every = F.transform(
        F.split(text, "\n", -1),
        lambda line, at: F.struct(
            at.alias("at"),
            F.xxhash64(F.trim(line)).alias("hash"),
            F.regexp_count(line, F.lit(WORD)).alias("words"),
        ),
    )
    return F.filter(every, lambda line: line["words"] > 0)


def _stretches(documents: DataFrame, min_words: int) -> DataFrame:
    """(id, text_hash, back, first, last, elected, run) for every stretch.

    Frames run over the words before or up to a line, so one holds at most
    ``min_words`` lines.
    """
    document = Window.partitionBy("id", "text_hash")
    lines = (
        documents.groupBy("id", "text_hash")
        .agg(F.first("lines").alias("lines"))
        .select("id", "text_hash", F.inline("lines"))
        .withColumn("until", F.sum("words").over(document.orderBy("at")))
        .withColumn("before", F.col("until") - F.col("words"))
    )
    onwards = document.orderBy("before").rangeBetween(0, min_words - 1)
    back = document.orderBy("until").rangeBetween(1 - min_words, 0)

    def stretch(frame, backwards: bool) -> Column:
        return F.struct(
            F.lit(backwards).alias("back"),
            F.min("at").over(frame).alias("first"),
            F.max("at").over(frame).alias("last"),
            F.min("hash").over(frame).alias("elected"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("run"),
            F.sum("words").over(frame).alias("total"),
        )

    return (
        lines.select("id", "text_hash", F.array(stretch(onwards, False), stretch(back, True)).alias("both"))
        .select("id", "text_hash", F.inline("both"))
        .where(F.col("total") >= min_words)
        .drop("total")
    )


def drop_repeated_runs(
    documents: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All documents without the line runs that an earlier place holds already.

    A line goes when it lies in a run of at least ``min_words`` words that also
    begins at an earlier place: in a document with a smaller id, or further up
    in the same one.  The earliest copy of every line stays.  Lines without a
    word neither count nor break a run; those within a run go with it.  Returns every column, with the
    text rewritten, and ``dropped_lines``: the numbers of the lines that went,
    from 0.

    A NULL text stays NULL and drops nothing.  NULL ids sort first.  Rows that
    repeat both id and text are one document and lose the same lines.  An input
    column named dropped_lines is replaced.
    """
    spark = documents.sparkSession
    text_hash = F.xxhash64(text_column)
    folder = new_run_folder(spark, "line-runs")
    prepared = documents.select(
        F.col(id_column).alias("id"), text_hash.alias("text_hash"), _lines(F.col(text_column)).alias("lines")
    ).where(F.size("lines") > 0)
    _stretches(prepared, min_words).write.parquet(folder)
    stretches = spark.read.parquet(folder)

    place = F.struct("id", "text_hash", "first")
    recurring = (
        stretches.groupBy("elected")
        .agg(F.min(place).alias("one"), F.max(place).alias("other"))
        .where("one != other")
        .select("elected")
    )
    candidates = stretches.join(recurring, "elected", "left_semi")
    earliest = candidates.groupBy("back", "run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    repeated = candidates.join(earliest.where("earliest != latest"), ["back", "run"]).where(place != F.col("earliest"))
    covered = F.transform(F.collect_list(F.struct("first", "last")), lambda r: F.sequence(r["first"], r["last"]))
    dropped = repeated.groupBy("id", "text_hash").agg(F.sort_array(F.array_distinct(F.flatten(covered))).alias("dropped"))

    whole = "_" * (1 + max(map(len, documents.columns)))  # longer than any column's name, so none has it
    document = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    joined = documents.select(document.alias(whole), F.col(id_column).alias("left_id"), text_hash.alias("left_hash")).join(
        dropped, F.col("left_id").eqNullSafe(F.col("id")) & (F.col("left_hash") == F.col("text_hash")), "left"
    )
    text = F.col(f"{whole}.`{text_column}`")
    lines = F.split(text, "\n", -1)
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    rest = F.array_join(F.transform(numbers, lambda at: F.get(lines, at)), "\n")
    columns = [
        F.when(F.col("dropped").isNull(), text).otherwise(rest).alias(c) if c == text_column else F.col(f"{whole}.`{c}`")
        for c in documents.columns
        if c != "dropped_lines"
    ]
    return joined.select(*columns, F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines"))
