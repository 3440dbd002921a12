"""Equal-size shards by histogram sort.

Documents are put in one global order and cut where the bytes below a key reach
each shard's share.  The cuts are found without sorting: every pass counts the
exact bytes and rows below a set of candidate keys on all partitions, and the
next candidates close in on the cuts.  Only then does each document move, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import shared_folder

#: Keys are 63 bits: 39 from the text, so that equal texts stay neighbours, and
#: 24 from the id, so that even a huge group of equal texts can be cut.
ID_BITS = 24
KEY_END = 1 << 63


class Cuts(NamedTuple):
    """Keys at which the order is cut, and the exact rows and bytes below each."""

    keys: np.ndarray
    rows: np.ndarray
    bytes: np.ndarray


def order_key(id_column: str, text_column: str) -> Column:
    """The place of a document in the global order."""
    group = F.xxhash64(text_column).bitwiseAND((KEY_END - 1) >> ID_BITS << ID_BITS)
    return group.bitwiseOR(F.xxhash64(id_column).bitwiseAND((1 << ID_BITS) - 1))


def _below(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact rows and bytes of all documents whose key lies below each probe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(len(probes) + 1, np.int64)
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            cell = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            rows += np.bincount(cell, minlength=rows.size)
            np.add.at(total, cell, batch.column(1).to_numpy())
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(rows[used]), pa.array(total[used])], ["cell", "rows", "bytes"]
        )

    counted = sizes.mapInArrow(count, "cell long, rows long, bytes long").groupBy("cell").agg(
        F.sum("rows"), F.sum("bytes")
    )
    cells = np.zeros((2, len(probes) + 1), np.int64)
    for cell, rows, total in counted.collect():
        cells[:, cell] = rows, total
    return tuple(np.cumsum(cells, axis=1)[:, :-1])


def find_cuts(sizes: DataFrame, parts: int, tolerance: float, probes: int = 4096) -> Cuts:
    """Cut the order of (key, size) rows into ``parts`` of near equal bytes.

    A cut is final when the bytes below it are within ``tolerance`` of a part's
    share, or when no document is left between the two nearest candidates.
    """
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = total / parts
    targets = share * np.arange(1, parts)
    low = np.zeros((3, parts - 1), np.int64)
    high = np.repeat(np.array([[KEY_END - 1], [rows], [total]], np.int64), parts - 1, axis=1)
    each = max(3, probes // parts)
    while True:
        error = np.minimum(targets - low[2], high[2] - targets)
        open_cuts = (error > tolerance * share) & (high[1] - low[1] > 1) & (high[0] - low[0] > 1)
        if not open_cuts.any():
            break
        steps = np.arange(1, each + 1) / (each + 1)
        width = (high[0] - low[0])[open_cuts]
        tried = low[0][open_cuts][:, None] + np.maximum(1, (width[:, None] * steps).astype(np.int64))
        whole = (width >= (each + 1) << ID_BITS)[:, None]
        tried = np.unique(np.where(whole, tried >> ID_BITS << ID_BITS, tried))
        known = np.stack([tried, *_below(sizes, tried)])
        at = np.searchsorted(known[2], targets, side="right")
        for n in np.flatnonzero(open_cuts):
            if at[n] > 0 and known[0, at[n] - 1] > low[0, n]:
                low[:, n] = known[:, at[n] - 1]
            if at[n] < tried.size and known[0, at[n]] < high[0, n]:
                high[:, n] = known[:, at[n]]
    nearest = np.where(targets - low[2] <= high[2] - targets, low, high)
    return Cuts(*nearest)


def shard_by_bytes(
    documents: DataFrame,
    shards: int = 24,
    tolerance: float = 0.001,
    cell_bytes: int = 64 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All documents with their ``size``, ``shard`` and ``slot``.

    A size is the UTF-8 bytes of the text (NULL: none) plus 8 for the id.
    Shards are as equal in bytes as whole documents allow, within ``tolerance``
    of a shard.  Slots number a shard's documents from 0 without gaps.  Each
    shard is numbered in cells of about ``cell_bytes`` (65,536 cells at most),
    so that no task holds a whole shard.

    Equal texts are neighbours and share a shard unless a cut falls between
    them.  Repeated rows and NULL ids are placed like any other row.  Fewer
    documents than shards leave some shards empty.  Input columns named size,
    shard or slot are replaced.
    """
    shared_folder(documents.sparkSession)
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8
    sizes = documents.select(order_key(id_column, text_column).alias("key"), size.alias("size")).checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    cells = min(max(1, -(-total // (shards * cell_bytes))), max(1, 65_536 // shards))
    cuts = find_cuts(sizes, shards * cells, tolerance / cells)
    starts = np.concatenate([[0], cuts.rows])

    @F.arrow_udf("shard int, cell int, first long")
    def place(keys: pa.Array) -> pa.Array:
        cell = np.searchsorted(cuts.keys, keys.to_numpy(), side="right")
        shard = cell // cells
        columns = [shard.astype(np.int32), cell.astype(np.int32), starts[cell] - starts[shard * cells]]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["shard", "cell", "first"])

    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    placed = documents.select(
        whole, order_key(id_column, text_column).alias("key"), size.alias("size"), F.col(id_column).alias("id")
    ).withColumn("place", place("key"))
    in_cell = Window.partitionBy("place.cell").orderBy("key", "id")
    kept = [F.col(f"document.`{c}`") for c in documents.columns if c not in ("size", "shard", "slot")]
    return placed.withColumn("at", F.row_number().over(in_cell)).select(
        *kept, "size", "place.shard", (F.col("place.first") + F.col("at") - 1).alias("slot")
    )
