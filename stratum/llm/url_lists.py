"""URL filters whose lists change over time.

A list is a history of dated entries that put a host or a path on it or take it
off again.  The entries become intervals of validity, and each capture is judged
by what was on the lists when it was fetched, not by what is on them today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from dated list entries.

    ``entries`` has (list_name, pattern, listed, changed_at).  An entry holds
    until the next one for the same pattern on the same list; the last one is
    open-ended, with a NULL ``valid_to``.  Of entries with equal times, one that
    takes the pattern off wins.  Entries with a NULL anywhere have no effect.
    """
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return (
        entries.select("list_name", F.lower("pattern").alias("pattern"), "listed", "changed_at")
        .dropna()
        .groupBy("list_name", "pattern", "changed_at")
        .agg(F.min("listed").alias("listed"))
        .withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, and the host with each leading path."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", "")
    bare = F.regexp_replace(bare, r"^[^/?#]*@|[?#].*$", "")
    host = F.regexp_replace(F.split(bare, "/").getItem(0), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")
    )
    steps = F.filter(F.slice(F.split(bare, "/"), 2, 1_000_000), lambda step: step != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, n), "/"))
    )).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, paths))


def match_url_lists(
    captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at"
) -> DataFrame:
    """All captures with ``matches``: the (list_name, pattern, valid_from) in force when fetched.

    An entry counts from its own time on, up to but not at the time of the next.
    A verdict depends only on the URL and the time, so repeated captures are
    judged once, and the as-of join runs on the patterns that cover a URL.

    A NULL URL or time matches nothing.  Input columns named matches are replaced.
    """
    intervals = validity_intervals(entries)
    visits = captures.select(F.col(url_column).alias("_url"), F.col(time_column).alias("_at")).dropna().distinct()
    found = (
        visits.withColumn("pattern", F.explode(url_patterns(F.col("_url"))))
        .join(intervals, "pattern")
        .where((F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
        .groupBy("_url", "_at")
        .agg(F.sort_array(F.collect_list(F.struct("list_name", "pattern", "valid_from"))).alias("_matches"))
    )
    rows = captures.drop("matches")
    none = F.array().cast("array<struct<list_name:string,pattern:string,valid_from:timestamp>>")
    return rows.join(found, (rows[url_column] == found["_url"]) & (rows[time_column] == found["_at"]), "left").select(
        *(rows[f"`{c}`"] for c in rows.columns), F.coalesce("_matches", none).alias("matches")
    )
