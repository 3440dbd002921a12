"""Gapless ranks of pieces among all pieces of their length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A length and a rank in one number: lengths lie above this many bits.
RANK_BITS = 44


def rank_by_length(pieces: DataFrame, histogram: dict[int, int], cells: int = 50_000) -> DataFrame:
    """Each piece as (row, length, rank): the whole row, and its rank from 0 within its length.

    ``histogram`` counts the rows of each ``length``.  Rows of one length are
    numbered in cells, about ``cells`` over all lengths, so that a very common
    length is spread over many tasks.  Repeated rows get ranks of their own.
    ``pieces`` must give the same rows each time it is read.
    """
    each = max(4096, -(-sum(histogram.values()) // cells))
    parts = np.ones(max(histogram, default=0) + 1, np.int64)
    for length, n in histogram.items():
        parts[length] = -(-n // each)
    columns = [F.col(f"`{c}`") for c in pieces.columns]
    order = F.xxhash64(*columns)
    spread = pieces.select(
        F.struct(*columns).alias("row"),
        F.col("length").cast("int").alias("length"),
        order.alias("order"),
        F.pmod(order, F.get(F.lit(parts.tolist()), F.col("length").cast("int"))).alias("cell"),
    )
    before: dict[tuple[int, int], int] = {}
    seen: Counter = Counter()
    common = [length for length in histogram if parts[length] > 1]
    counted = spread.where(F.col("length").isin(common)).groupBy("length", "cell").count() if common else None
    for length, cell, n in counted.orderBy("length", "cell").collect() if common else []:
        before[length, cell] = seen[length]
        seen[length] += n

    @F.arrow_udf("long")
    def ranked(length: pa.Array, cell: pa.Array, number: pa.Array) -> pa.Array:
        length, cell, number = (x.to_numpy() for x in (length, cell, number))
        start = np.fromiter((before.get(key, 0) for key in zip(length.tolist(), cell.tolist())), np.int64, length.size)
        return pa.array(start + number - 1)

    number = F.row_number().over(Window.partitionBy("length", "cell").orderBy("order")).cast("long")
    return spread.withColumn("number", number).select(
        "row", "length", ranked("length", "cell", "number").alias("rank")
    )
