"""Data-quality checks, schema contracts and drift guards.

A check returns the offending rows (or values) as a DataFrame, so it is lazy
and distributed: grouped checks aggregate partially on each partition before
they shuffle, which keeps a value held by a third of all rows cheap.  Only
counts and scalar ages ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

SEVERITIES = ("warn", "error")


class SchemaMismatch(ValueError):
    """A load whose columns differ from a contract or from the stored table."""

    def __init__(self, message: str, column: str):
        super().__init__(message)
        self.column = column


class AmbiguousMatch(ValueError):
    """A merge was refused because a stored row could match several source rows."""


class QualityFailure(RuntimeError):
    """Raised when an error-severity check fails and the run must stop."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, all columns unchanged."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """``(unique_field, n_records)`` for each non-NULL value held by two or more rows."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """``(value_field, n_records)`` for each non-NULL value outside ``values``.

    Comparison is exact: case and blanks count.  NULL passes.
    """
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationship(df: DataFrame, col: str, parents: DataFrame, parent_col: str) -> DataFrame:
    """Ids in ``col`` that no row of ``parents`` has, with the number of rows that name them.

    NULL refers to nothing and passes.  Ids are counted before they are looked up,
    so an id named very often is one row in the join.
    """
    named = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(F.count("*").alias("referring_rows"))
    return named.join(parents.select(F.col(parent_col).alias("missing_id")), "missing_id", "left_anti")


@dataclass(frozen=True)
class Check:
    """A named check, its severity and the DataFrame of its failures."""

    name: str
    severity: str
    failures: DataFrame

    def __post_init__(self):
        if self.severity not in SEVERITIES:
            raise ValueError(f"severity must be one of {SEVERITIES}")


def check_summary(checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name, severity, failures, status``.

    The failure count is the number of rows the check returns, so a grouped
    check counts distinct failing values.  ``status`` is ``pass`` with no
    failure, else the check's severity.  All counts run as one Spark job.
    """
    parts = [
        c.failures.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.name).alias("check_name"),
            F.lit(c.severity).alias("severity"),
            F.col("failures"),
        )
        for c in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def raise_on_errors(summary_rows: Sequence) -> None:
    """Stop the run when any error-severity check failed."""
    failed = [r["check_name"] for r in summary_rows if r["status"] == "error"]
    if failed:
        raise QualityFailure("error-severity checks failed: " + ", ".join(failed))


def store_failures(store, check_name: str, failures: DataFrame, namespace: str = "_data_quality") -> DataFrame:
    """Store a check's result for audit, replacing the previous one; returns the stored rows."""
    name = f"{namespace}.{check_name}"
    store.replace(name, failures)
    return store.read_replaced(name)


def source_freshness(
    df: DataFrame,
    loaded_at: str,
    checked_at: dt.datetime,
    warn_after: dt.timedelta,
    error_after: dt.timedelta,
    window: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """Age of the newest ``loaded_at`` value, graded pass, warn or error.

    One row: ``max_loaded_at, checked_at, age_seconds, status``.  Limits are
    strict (an age equal to a limit does not cross it).  With no qualifying row
    the age is NULL and the source counts as stale, i.e. ``error``.  ``window``
    first restricts the rows to an inclusive event-time range.
    """
    rows = df
    if window is not None:
        lo, hi = window
        rows = rows.where(
            (F.col(loaded_at) >= F.lit(lo).cast("timestamp"))
            & (F.col(loaded_at) <= F.lit(hi).cast("timestamp"))
        )
    now = F.lit(checked_at).cast("timestamp")
    age = F.floor((F.unix_micros(now) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000))
    warn_s = int(warn_after.total_seconds())
    error_s = int(error_after.total_seconds())
    return (
        rows.agg(F.max(loaded_at).alias("max_loaded_at"))
        .select(
            F.col("max_loaded_at"),
            now.alias("checked_at"),
            age.cast("bigint").alias("age_seconds"),
        )
        .withColumn(
            "status",
            F.when(F.col("age_seconds").isNull(), F.lit("error"))
            .when(F.col("age_seconds") > F.lit(error_s), F.lit("error"))
            .when(F.col("age_seconds") > F.lit(warn_s), F.lit("warn"))
            .otherwise(F.lit("pass")),
        )
    )


def _same_type(a: DataType, b: DataType) -> bool:
    """Type equality that ignores nullability, also inside nested types."""
    return a.simpleString() == b.simpleString()


def compare_columns(actual: StructType, expected: StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` naming the first missing, extra or retyped column.

    Names and types are compared; order and nullability are not.
    """
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    for name, dtype in want.items():
        if name not in have:
            raise SchemaMismatch(f"{what}: column {name} is missing", name)
        if not _same_type(have[name], dtype):
            raise SchemaMismatch(
                f"{what}: column {name} has type {have[name].simpleString()}, "
                f"expected {dtype.simpleString()}",
                name,
            )
    for name in have:
        if name not in want:
            raise SchemaMismatch(f"{what}: unexpected column {name}", name)


def schema_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """Admit ``df`` only if its columns match the contract; output in contract order."""
    compare_columns(df.schema, contract, "schema contract")
    return df.select(*[F.col(f.name) for f in contract.fields])


def schema_drift_guard(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Reject a load that adds, drops or retypes a column of the stored table.

    Returns ``df`` in the stored column order, so appended files line up.
    """
    compare_columns(df.schema, stored.schema, "schema change")
    return df.select(*[F.col(c) for c in stored.columns])


def key_constraints(df: DataFrame, key: str) -> DataFrame:
    """Declare ``key`` NOT NULL: the job that writes the result fails on a NULL.

    Uniqueness of a primary key is informational; report it with ``check_unique``.
    """
    from stratum.operators.ingest import not_null_gate

    return not_null_gate(df, key, f"NOT NULL constraint violated: column {key} is NULL")


def assert_unique_keys(df: DataFrame, key: str, what: str = "merge source") -> None:
    """Raise if ``key`` is NULL or repeated in ``df``.

    One grouped job with map-side partial counts; at most one offending key
    reaches the driver.
    """
    bad = (
        df.groupBy(F.col(key).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("k").isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        k, n = bad[0]["k"], bad[0]["n"]
        reason = "NULL key" if k is None else f"key {k} occurs {n} times"
        raise AmbiguousMatch(f"{what}: ambiguous match on {key}: {reason}")
