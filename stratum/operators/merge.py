"""Upserts and Type-1 merges, expressed as joins.

Parquet has no ``MERGE``, so each merge is a pure function
``(stored, source, run_ts) -> next state``; the caller stores the result as a
new version of the table.  Both sides carry a marker column, so a match is
detected by the marker and never by a nullable data value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.keys import row_hash_concat
from stratum.operators.quality import assert_unique_keys, compare_columns

S_MARK = "__in_source"
T_MARK = "__in_target"
PASSES = "__passes"
OTHER_KEY = "__other_key"


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def prior_state_join(src: DataFrame, prev: DataFrame, key: str) -> DataFrame:
    """Pair each source row with its stored row, if any (aliases ``s`` and ``t``)."""
    s = src.withColumn(S_MARK, F.lit(True)).alias("s")
    t = prev.withColumn(T_MARK, F.lit(True)).alias("t")
    return s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "left")


def absent_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows whose key the other table lacks, such as stored keys that have left the source; NULL is a key."""
    return rows.join(other.select(F.col(key).alias(OTHER_KEY)), F.col(key).eqNullSafe(F.col(OTHER_KEY)), "left_anti")


def reconcile_join(src: DataFrame, prev: DataFrame, key: str, null_is_key: bool = False) -> DataFrame:
    """Line up new, matched and vanished keys (full outer join, aliases ``s``/``t``).

    Rows with a NULL key match each other only with ``null_is_key``.
    """
    s = src.withColumn(S_MARK, F.lit(True)).alias("s")
    t = prev.withColumn(T_MARK, F.lit(True)).alias("t")
    ours, theirs = F.col(f"s.{key}"), F.col(f"t.{key}")
    return s.join(t, ours.eqNullSafe(theirs) if null_is_key else ours == theirs, "full_outer")


def row_change_flag(check_cols: Sequence[str]) -> Column:
    """True when the concatenated-text MD5 of the source's columns differs from the target's."""
    return row_hash_concat(list(check_cols), "s") != row_hash_concat(list(check_cols), "t")


def change_stamp(changed: Column, run_ts: dt.datetime, stamp: str = "updated_at") -> Column:
    """The run time where ``changed`` holds, else the stored stamp."""
    return F.when(changed, _ts(run_ts)).otherwise(F.col(f"t.{stamp}"))


def column_survivorship(col: str, default: object | None = None) -> Column:
    """Source value, else the stored value, else the default: a NULL never erases."""
    parts = [F.col(f"s.{col}"), F.col(f"t.{col}")]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def soft_delete_flag() -> Column:
    """Active while the key is present in the source."""
    return F.col(S_MARK).isNotNull()


def merge_update_columns(
    prev: DataFrame | None,
    src: DataFrame,
    key: str,
    update_cols: Sequence[str],
    check_cols: Sequence[str],
    run_ts: dt.datetime,
    stamp: str = "updated_at",
) -> DataFrame:
    """Upsert that updates only some columns of matched keys and never deletes.

    First run: the source with ``stamp = run_ts``.  Later runs: a new key is
    inserted whole, stamped with the run time if its ``check_cols`` hash differs
    from that of an all-NULL row (else NULL); a matched key takes the source's
    ``update_cols`` and a new stamp when its hash changed, keeping every other
    stored column; a key missing from the source is kept as stored.  The source
    must have the stored columns (bar the stamp) and unique, non-NULL keys.
    """
    if prev is None:
        return src.withColumn(stamp, _ts(run_ts))
    compare_columns(src.withColumn(stamp, _ts(run_ts)).schema, prev.schema, "merge source")
    assert_unique_keys(src, key)
    out = []
    for c in prev.columns:
        if c == stamp:
            expr = change_stamp(row_change_flag(check_cols), run_ts, stamp)
        elif c in update_cols:
            expr = F.col(f"s.{c}")
        else:
            expr = F.when(F.col(T_MARK).isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(expr.alias(c))
    merged = prior_state_join(src, prev, key).select(*out)
    return absent_keys(prev, src, key).unionByName(merged)


def upsert_columns(prev: DataFrame | None, src: DataFrame, key: str, update_cols: Sequence[str]) -> DataFrame:
    """Upsert that inserts new keys whole and overwrites only ``update_cols`` of known ones.

    Nothing is deleted; stored keys missing from ``src`` stay as they are.  The
    output has the stored table's columns (the source's on the first run).
    """
    if prev is None:
        return src
    joined = (
        src.withColumn(S_MARK, F.lit(True)).alias("s")
        .join(prev.withColumn(T_MARK, F.lit(True)).alias("t"),
              F.col(f"s.{key}") == F.col(f"t.{key}"), "full_outer")
    )
    out = []
    for c in prev.columns:
        if c in update_cols:
            expr = F.when(F.col(S_MARK).isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(F.col(T_MARK).isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(expr.alias(c))
    return joined.select(*out)


def merge_with_predicate(
    prev: DataFrame,
    src: DataFrame,
    key: str,
    predicate: Column,
    merged: Sequence[Column] | None = None,
    insert_beside: bool = True,
) -> DataFrame:
    """Upsert in which only stored rows that pass ``predicate`` can match.

    Stored rows failing the (NULL-safe) predicate stay as they are.  A source row
    whose stored twin fails it is inserted beside that row, or with
    ``insert_beside`` off has no effect.  ``merged`` builds the columns of new,
    matched and vanished keys from the aliases ``s`` and ``t``; by default the source
    row replaces the stored one.
    """
    passes = F.coalesce(predicate, F.lit(False))
    if merged is None:
        merged = [
            F.when(F.col(S_MARK).isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in prev.columns
        ]
    if insert_beside:
        joined = reconcile_join(src, prev.where(passes), key)
    else:
        joined = reconcile_join(src, prev.withColumn(PASSES, passes), key).where(F.coalesce(PASSES, F.lit(True)))
    return prev.where(~passes).unionByName(joined.select(*merged))


def scd1_soft_delete(
    prev: DataFrame | None,
    src: DataFrame,
    key: str,
    columns: Sequence[str],
    check_cols: Sequence[str],
    defaults: Mapping[str, object],
    run_ts: dt.datetime,
    flag: str = "is_active",
    stamp: str = "updated_at",
    check_unique: bool = True,
) -> DataFrame:
    """Type-1 table with an active flag and a change stamp.

    ``columns`` is the output order of the data columns; ``flag`` and ``stamp``
    follow them.  First run: every source row with defaults filled, active,
    stamped with the run time.  Later runs, per key:

    * source and active stored row: each column by survivorship (source, else
      stored, else default); stamp moves to the run time when the raw source's
      ``check_cols`` hash differs from the stored one;
    * source only: inserted with defaults, active, NULL stamp;
    * active stored row only: kept, marked inactive, stamped when its hash
      differs from an all-NULL row;
    * inactive stored row: kept as is; the key is never reactivated.
    """
    if prev is None:
        first = src.fillna({c: v for c, v in defaults.items()})
        return first.select(
            *[F.col(c) for c in columns],
            F.lit(True).alias(flag),
            _ts(run_ts).alias(stamp),
        )
    compare_columns(
        src.select(*columns).withColumn(flag, F.lit(True)).withColumn(stamp, _ts(run_ts)).schema,
        prev.schema, "merge source",
    )
    if check_unique:
        assert_unique_keys(src, key)
    changed = F.col(T_MARK).isNotNull() & row_change_flag(check_cols)
    merged = [
        *[column_survivorship(c, defaults.get(c)).alias(c) for c in columns],
        soft_delete_flag().alias(flag),
        change_stamp(changed, run_ts, stamp).alias(stamp),
    ]
    return merge_with_predicate(prev, src, key, F.col(flag), merged, insert_beside=False)
