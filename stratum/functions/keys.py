"""Hashed keys, version ids and change hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text hashed in place of a NULL key part, so that a NULL key still gets a
#: stable, non-NULL hash.  Keys made elsewhere with the same rule join ours.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts' text, joined by ``-``.

    A NULL part is hashed as ``SURROGATE_NULL_TOKEN``.  A foreign key hashed
    with this function equals the primary key of the table it points to, so the
    two join without a lookup table.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL_TOKEN)) for c in cols]
    return F.md5(parts[0] if len(parts) == 1 else F.concat_ws("-", *parts))


def key_rank(*keys: Column) -> Column:
    """One number that orders rows by hashed keys as these keys' text does.

    It has the first 15 hex digits shared out among the keys, so that differing keys
    are equal in it by rare chance only.  NULL without a key.
    """
    if not keys:
        return F.lit(None).cast("long")
    return F.conv(F.concat(*[F.substring(key, 1, 15 // len(keys)) for key in keys]), 16, 10).cast("long")


def utc_text(ts: str | Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC.

    The fraction appears only when it is non-zero, without trailing zeros.  The
    result does not depend on the session's time zone.
    """
    return F.to_utc_timestamp(_col(ts), F.current_timezone()).cast("string")


def scd_id(key: str | Column, version_ts: str | Column) -> Column:
    """Version id of a Type-2 history row: MD5 of ``key|version time``.

    Each part is taken as text, NULL as the empty string.
    """
    return F.md5(
        F.concat(
            F.coalesce(_col(key).cast("string"), F.lit("")),
            F.lit("|"),
            F.coalesce(utc_text(version_ts), F.lit("")),
        )
    )


def row_hash_concat(cols: list[str], prefix: str | None = None) -> Column:
    """MD5 of the columns' text concatenated without a separator, NULL as ``''``.

    This is the change hash of the Type-1 merges.  It cannot tell ``('ab', 'c')``
    from ``('a', 'bc')`` or NULL from ``''``; callers that need an exact test
    compare columns null-safely instead.  Booleans hash as ``true``/``false``.
    """
    name = (lambda c: f"{prefix}.{c}") if prefix else (lambda c: c)
    return F.md5(F.concat(*[F.coalesce(F.col(name(c)).cast("string"), F.lit("")) for c in cols]))
