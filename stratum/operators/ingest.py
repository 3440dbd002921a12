"""Incremental loading: hashed keys, load stamps, high-water marks and windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.keys import surrogate_key


def surrogate_keys(df: DataFrame, keys: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Prepend hashed key columns, in the mapping's order, before ``df``'s columns.

    ``keys`` maps each output name to the column (or columns) it hashes, e.g.
    ``{"booking_id_sk": "booking_id", "user_id_sk": "user_id"}``.
    """
    made = []
    for out, cols in keys.items():
        parts = [cols] if isinstance(cols, str) else list(cols)
        made.append(surrogate_key(*parts).alias(out))
    return df.select(*made, *[F.col(c) for c in df.columns if c not in keys])


def restored_keys(df: DataFrame, keys: Mapping[str, str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``df``, with the hashed keys among them made anew from their ids.

    Hashed keys do not compress, and make up most bytes of a narrow row.  Steps that
    shuffle many rows drop them before and restore them after.
    """
    return df.select(*[surrogate_key(keys[c]).alias(c) if c in keys else F.col(c) for c in columns])


def load_stamp(df: DataFrame, run_ts: dt.datetime, name: str = "elt_load_time") -> DataFrame:
    """Append the run's load time, one value for the whole load."""
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))


def high_watermark(prev: DataFrame, cursor: str) -> tuple[object | None, int]:
    """Largest cursor value stored so far, and the stored row count.

    One aggregate job that reads a single column; only two scalars reach the
    driver.  The mark is None when the table is empty or every cursor is NULL.
    """
    row = prev.agg(F.max(cursor).alias("mark"), F.count(F.lit(1)).alias("n")).first()
    return row["mark"], int(row["n"])


def high_watermark_filter(df: DataFrame, mark: object | None, cursor: str) -> DataFrame:
    """Rows whose cursor is strictly above the mark.

    Rows tied with the mark, late rows below it and NULL cursors never pass.  A
    NULL mark admits nothing.
    """
    if mark is None:
        return df.where(F.lit(False))
    return df.where(F.col(cursor) > F.lit(mark))


def event_window_filter(
    df: DataFrame, col: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Rows whose event time lies in ``[start, end]``, both ends included.

    Bounds are typed timestamps, so Parquet row groups outside the window are
    skipped by the pushed-down filter.
    """
    return df.where(
        (F.col(col) >= F.lit(start).cast("timestamp")) & (F.col(col) <= F.lit(end).cast("timestamp"))
    )


def not_null_gate(df: DataFrame, col: str, message: str | None = None) -> DataFrame:
    """Fail the job that writes ``df`` if ``col`` is NULL on any row.

    The test rides along with the write itself (``raise_error`` inside the
    projection), so it costs no extra pass over the data, and a failing job
    commits nothing.
    """
    text = message or f"NOT NULL constraint violated: column {col} is NULL"
    return df.withColumn(col, F.when(F.col(col).isNull(), F.raise_error(F.lit(text))).otherwise(F.col(col)))


def missing_rows(src: DataFrame, stored: DataFrame) -> DataFrame:
    """Source rows that the stored table lacks, repeats counted.

    Rows agree when all source columns do, NULL with NULL.  A row that the source
    holds n times and the table k times comes back n - k times.  Repeats are
    counted before the shuffle, so a row repeated very often is one row there.
    """
    return src.exceptAll(stored.select(*src.columns))


def append_above_mark(store, name: str, rows: DataFrame, cursor: str, prepare=None) -> None:
    """Append the rows whose cursor is above the stored table's high-water mark.

    The first call (no table, or an empty one) stores every row.  ``prepare``
    turns the admitted source rows into table rows (keys, load time, contract);
    a load whose columns differ from the stored table is refused before any
    write, and a later run that admits no row writes nothing.  Of the stored table,
    only the loads that hold the mark are read, not all of its history.
    """
    from stratum.operators.quality import schema_drift_guard

    prev = store.read_loads(name, store.marking_loads(name))
    admitted, stored_rows = rows, 0
    if prev is not None:
        mark, stored_rows = high_watermark(prev, cursor)
        if stored_rows > 0:
            admitted = high_watermark_filter(rows, mark, cursor)
    out = prepare(admitted) if prepare is not None else admitted
    if prev is not None:
        out = schema_drift_guard(out, prev)
        # Nothing new: write nothing, so frequent runs leave no empty files.
        # The probe stops at the first admitted row, and the pushed-down
        # cursor filter lets Parquet skip row groups by their statistics.
        if stored_rows > 0 and admitted.isEmpty():
            return
    store.append(name, out)


def incremental_append(store, name: str, rows: DataFrame, cursor: str, prepare=None) -> DataFrame:
    """``append_above_mark``; returns the whole table after the append."""
    append_above_mark(store, name, rows, cursor, prepare)
    return store.read_appended(name)
