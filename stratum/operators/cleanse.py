"""Deduplication and cleansing of bronze rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.phone import phone_standardize
from stratum.sources.tables import TableStore

DEFAULT_TEXT = "Unknown"


def column_projection(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Narrow a table to its published columns, in the given order."""
    return df.select(*[F.col(c) for c in cols])


def null_default_fill(df: DataFrame, cols: Sequence[str], default: str = DEFAULT_TEXT) -> DataFrame:
    """Replace NULL in the given text columns; empty strings stay empty."""
    return df.fillna(default, subset=list(cols))


def active_filter(df: DataFrame, flag: str, keep_null: bool = False) -> DataFrame:
    """Rows whose flag is true; a NULL flag counts as ``keep_null``."""
    return df.where(F.coalesce(F.col(flag), F.lit(keep_null)))


def _as_cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    tiebreak: Sequence[str | Column] | None = None,
) -> DataFrame:
    """The newest row of each key.

    Rows are ranked by ``order`` descending, NULL below every value.  Rows tied
    on ``order`` are ranked by ``tiebreak`` columns descending (by default all
    remaining columns in table order), so the choice is deterministic and does
    not depend on partitioning.

    Planned as ``row_number() = 1``, which Spark turns into a partial top-1 per
    key on each map partition before the shuffle and a final one after it, so a
    key holding a third of all rows sends one row per partition, not all of them.
    """
    keys = _as_cols(key)
    orders = _as_cols(order)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c not in orders]
    ranking: list[Column] = [
        (F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in [*orders, *tiebreak]
    ]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ranking)
    rank_col = "__row_rank"
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def latest_active_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    flag: str,
    tiebreak: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Drop inactive rows first, then keep the newest remaining row per key.

    A key whose newest row is inactive survives through an older active row; a
    key with no active row disappears.
    """
    return latest_per_key(active_filter(df, flag), key, order, tiebreak)


def fold_loads(
    store: TableStore,
    source: str,
    target: str,
    choose: Callable[[DataFrame], DataFrame],
    derived: Sequence[str] = (),
) -> DataFrame:
    """Keep the chosen row of each key of an append table as a table of its own.

    ``choose`` picks one row of each key, such as ``latest_per_key`` does, in a way
    that choosing among chosen rows and new ones equals choosing among all.  Only
    loads that came since the last call are read and folded in.  The target's
    newest state bears the name of the last load in it.  A full refresh of the
    source starts anew.  Loads of one table must follow one another.  The target does
    without the ``derived`` columns, which its readers can make from the others.
    """
    loads, folded = store.loads(source), store.last_writer(target)
    known = folded in loads
    new = loads[loads.index(folded) + 1 :] if known else loads
    if new:
        rows = store.read_loads(source, new).drop(*derived)
        if known:
            rows = store.read_replaced(target).unionByName(rows)
        store.replace(target, choose(rows), writer=new[-1])
    return store.read_replaced(target)


def standardize_phone_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a column of phone numbers in standard form."""
    return df.withColumn(out or col, phone_standardize(col))
