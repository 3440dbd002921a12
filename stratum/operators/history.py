"""Type-2 slowly changing dimensions without ``MERGE``.

A history holds one row per version of a key.  Four metadata columns follow the
data columns: ``record_scd_id`` (MD5 of key and version time),
``record_updated_at``, ``record_start_date`` and ``record_end_date`` (NULL for
the open version).

A run joins only the *open* versions (at most one per key) with the source, so
the shuffle is bounded by the number of keys, never by the length of history.
Closed versions never change and never enter the join; only their ids are
consulted, for keys that come back.  Hashed keys named in ``hashed`` stay out of the
join, which then goes by the id, and are made anew after it.  Each joined row yields its outcome rows in
one pass (``inline`` over an array of at most two structs): the stored version
kept open or closed, and the new version if one opens.  The result carries a
``state`` column (``open`` / ``closed``) for ``TableStore.replace_history``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.keys import scd_id, surrogate_key
from stratum.operators.merge import S_MARK, T_MARK, absent_keys, reconcile_join
from stratum.sources.tables import STATE_COLUMN

META_COLUMNS = ("record_scd_id", "record_updated_at", "record_start_date", "record_end_date")


def current_version_filter(history: DataFrame, current_only: bool = True) -> DataFrame:
    """Open versions only, or the whole history when ``current_only`` is off."""
    return history.where(F.col("record_end_date").isNull()) if current_only else history


def scd2_initialize(src: DataFrame, key: str, version_ts: Column) -> DataFrame:
    """Turn source rows into open versions stamped with ``version_ts``."""
    return src.select(
        *[F.col(c) for c in src.columns],
        scd_id(F.col(key), version_ts).alias("record_scd_id"),
        version_ts.cast("timestamp").alias("record_updated_at"),
        version_ts.cast("timestamp").alias("record_start_date"),
        F.lit(None).cast("timestamp").alias("record_end_date"),
    )


def _value(side: str, col: str, hashed: Mapping[str, str]) -> Column:
    """A column of one side of the join; a hashed key is made from its id."""
    return surrogate_key(f"{side}.{hashed[col]}") if col in hashed else F.col(f"{side}.{col}")


def _without_standing(
    src: DataFrame,
    open_prev: DataFrame,
    closed_prev: DataFrame,
    key: str,
    version_ts: Column,
    hashed: Mapping[str, str],
) -> DataFrame:
    """Source rows, less those whose version is stored and closed already.

    Only keys without an open version can come back, so only their ids meet the
    closed versions, and no other row is shuffled for it.
    """
    joined = hashed.get(key, key)
    returning = absent_keys(src, open_prev, joined).alias("s")
    version = scd_id(_value("s", key, hashed), version_ts)
    ids = returning.select(F.col(joined).alias("standing"), version.alias("record_scd_id"))
    standing = ids.join(closed_prev, "record_scd_id", "left_semi").select("standing")
    return src.join(standing, F.col(joined).eqNullSafe(F.col("standing")), "left_anti")


def _staged(
    open_prev: DataFrame,
    closed_prev: DataFrame | None,
    src: DataFrame,
    key: str,
    run_ts: dt.datetime,
    version_ts: Column,
    changed: Column,
    hard_deletes: bool,
    hashed: Mapping[str, str],
    changes_only: bool,
) -> DataFrame:
    data_cols = list(src.columns)
    if closed_prev is not None and not changes_only:
        src = _without_standing(src, open_prev, closed_prev, key, version_ts, hashed)
    joined = reconcile_join(src, open_prev, hashed.get(key, key), null_is_key=key in hashed)

    in_s = F.col(S_MARK).isNotNull()
    in_t = F.col(T_MARK).isNotNull()
    if closed_prev is not None and changes_only:
        # Few rows are here, so that a plan with fewer joins counts for more than what they shuffle.
        standing = closed_prev.select(F.col("record_scd_id").alias("standing"))
        returns = in_s & ~in_t & (scd_id(_value("s", key, hashed), version_ts) == F.col("standing"))
        joined = joined.join(standing, returns, "left_anti")
    is_changed = in_s & in_t & F.coalesce(changed, F.lit(False))
    run = F.lit(run_ts).cast("timestamp")
    closes = is_changed | (in_t & ~in_s & F.lit(hard_deletes))
    end_date = F.when(is_changed, version_ts).otherwise(run)

    stored_id = scd_id(_value("t", key, hashed), F.col("t.record_start_date")) if key in hashed else F.col("t.record_scd_id")
    stored = F.when(
        closes if changes_only else in_t,
        F.struct(
            *[_value("t", c, hashed).alias(c) for c in data_cols],
            stored_id.alias("record_scd_id"),
            F.col("t.record_updated_at").alias("record_updated_at"),
            F.col("t.record_start_date").alias("record_start_date"),
            F.when(closes, end_date).otherwise(F.col("t.record_end_date")).alias("record_end_date"),
            F.when(closes, F.lit("closed")).otherwise(F.lit("open")).alias(STATE_COLUMN),
        ),
    )
    opened = F.when(
        in_s & (~in_t | is_changed),
        F.struct(
            *[_value("s", c, hashed).alias(c) for c in data_cols],
            scd_id(_value("s", key, hashed), version_ts).alias("record_scd_id"),
            version_ts.cast("timestamp").alias("record_updated_at"),
            version_ts.cast("timestamp").alias("record_start_date"),
            F.lit(None).cast("timestamp").alias("record_end_date"),
            F.lit("open").alias(STATE_COLUMN),
        ),
    )
    return joined.select(F.inline(F.array(stored, opened))).where(F.col(STATE_COLUMN).isNotNull())


def _first_run(src: DataFrame, key: str, version_ts: Column) -> DataFrame:
    return scd2_initialize(src, key, version_ts).withColumn(STATE_COLUMN, F.lit("open"))


def scd2_timestamp(
    open_prev: DataFrame | None,
    closed_prev: DataFrame | None,
    src: DataFrame,
    key: str,
    updated_at: str,
    run_ts: dt.datetime,
    hard_deletes: bool = True,
    hashed: Mapping[str, str] = MappingProxyType({}),
    changes_only: bool = False,
) -> DataFrame:
    """History that opens a version when the source's ``updated_at`` advances.

    The version time is the row's own ``updated_at``.  A stored open version is
    closed at the new ``updated_at`` when that is later than its start (NULL is
    never later).  A key without an open version opens one unless a version
    with the same id already exists.  With ``hard_deletes``, an open key missing
    from the source is closed at ``run_ts``; micro-batches of a stream turn it off.
    ``src`` must have one row per key.  ``hashed`` maps hashed keys to the ids they are made from.
    With ``changes_only``, versions that stay open are left out of the result.
    """
    version_ts = F.col(f"s.{updated_at}") if open_prev is not None else F.col(updated_at)
    if open_prev is None:
        return _first_run(src, key, version_ts)
    changed = F.col(f"s.{updated_at}") > F.col("t.record_start_date")
    return _staged(open_prev, closed_prev, src, key, run_ts, version_ts, changed, hard_deletes, hashed, changes_only)


def scd2_check(
    open_prev: DataFrame | None,
    closed_prev: DataFrame | None,
    src: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: dt.datetime,
    hard_deletes: bool = True,
    hashed: Mapping[str, str] = MappingProxyType({}),
    changes_only: bool = False,
) -> DataFrame:
    """History that opens a version when any tracked column differs.

    Columns are compared NULL-safely (NULL equals only NULL).  The version time
    is ``run_ts``.  Untracked columns of an unchanged key are not refreshed.
    ``src`` must have one row per key.  ``hashed`` maps hashed keys to the ids they are made from.
    With ``changes_only``, versions that stay open are left out of the result.
    """
    version_ts = F.lit(run_ts).cast("timestamp")
    if open_prev is None:
        return _first_run(src, key, version_ts)
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    return _staged(open_prev, closed_prev, src, key, run_ts, version_ts, changed, hard_deletes, hashed, changes_only)
