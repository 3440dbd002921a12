"""Reports over the star schema and the histories."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.ingest import restored_keys
from stratum.operators.merge import S_MARK, T_MARK, reconcile_join


def destination_months(fact: DataFrame, destinations: DataFrame) -> DataFrame:
    """Bookings, cancellations and revenue per destination and month of check-in.

    The fact repeats a booking whose destination is stored twice; it counts once.
    Only bookings of such destinations are compared with each other.
    Bookings without a known destination form rows with a NULL key and name.
    Cancelled bookings bring no revenue.
    """
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    rows = fact.select("booking_id_sk", "destination_id_sk", "check_in", "status", "total_amount")
    repeated = destinations.groupBy("destination_id_sk").count().where("count > 1")
    once = rows.join(repeated, "destination_id_sk", "left_semi").dropDuplicates(["booking_id_sk"])
    months = (
        rows.join(repeated, "destination_id_sk", "left_anti")
        .unionByName(once)
        .groupBy("destination_id_sk", F.trunc("check_in", "month").alias("check_in_month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(cancelled).alias("cancelled"),
            F.coalesce(F.sum(F.when(~cancelled, F.col("total_amount"))), F.lit(0.0)).alias("revenue"),
        )
    )
    names = destinations.groupBy("destination_id_sk").agg(F.min("destination").alias("destination"))
    return months.join(names, "destination_id_sk", "left").select(
        "destination_id_sk", "destination", "check_in_month", "bookings", "cancelled", "revenue"
    )


def users_as_booked(
    bookings: DataFrame,
    deliveries: DataFrame,
    history: DataFrame,
    hashed: Mapping[str, str] = MappingProxyType({}),
) -> DataFrame:
    """Each booking with its user's attributes at the time of booking.

    ``deliveries`` holds every delivered row of the bookings; the earliest
    creation time among them is when a booking was made.  The version of the user
    that was valid then counts, closed or not.  Without one, its columns are NULL.
    ``hashed`` maps hashed keys to the ids they are made from; the joins then go by the
    ids, which are shorter.
    """
    booking, user = (hashed.get(key, key) for key in ("booking_id_sk", "user_id_sk"))
    made = deliveries.groupBy(F.col(booking).alias("made")).agg(F.min("created_at").alias("booked_at"))
    ids = bookings.select(booking, user)
    booked = ids.join(made, F.col(booking).eqNullSafe(F.col("made")), "left")
    taken = ["record_scd_id", "country", "user_type", "is_business", "company_name"]
    versions = history.select(F.col(user).alias("of_user"), "record_start_date", "record_end_date", *taken)
    valid = (
        F.col(user).eqNullSafe(F.col("of_user"))
        & (F.col("record_start_date") <= F.col("booked_at"))
        & (F.col("record_end_date").isNull() | (F.col("record_end_date") > F.col("booked_at")))
    )
    return restored_keys(booked.join(versions, valid, "left"), hashed, ["booking_id_sk", "user_id_sk", "booked_at", *taken])


def listing_months(bookings: DataFrame) -> DataFrame:
    """Nights sold and occupied per listing and month.

    ``bookings`` holds every delivered version.  The newest ones count (all of them,
    if several are tied), and none if any of these is cancelled.  A booking takes a
    night of a listing once, however often its rows repeat.  Only the days on which a
    listing's number of bookings changes are grouped, not every night.
    """
    by_age = Window.partitionBy("booking_id").orderBy(F.col("updated_at").desc_nulls_last())
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    newest = bookings.withColumn("age", F.rank().over(by_age)).where("age = 1")
    kept = newest.withColumn("off", F.max(cancelled).over(Window.partitionBy("booking_id"))).where(~F.col("off"))
    earlier = Window.partitionBy("booking_id", "property_id").orderBy("check_in").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("check_in", F.max("check_out").over(earlier))
    stays = kept.where("check_out > check_in").withColumn("start", start).where("check_out > start")
    change = lambda day, bookings: F.struct(F.col(day).alias("day"), F.lit(bookings).alias("bookings"))
    changes = (
        stays.select("property_id", F.inline(F.array(change("start", 1), change("check_out", -1))))
        .groupBy("property_id", "day")
        .agg(F.sum("bookings").alias("change"))
    )
    by_day = Window.partitionBy("property_id").orderBy("day")
    spans = changes.select(
        "property_id", "day", F.sum("change").over(by_day).alias("bookings"), F.lead("day").over(by_day).alias("until")
    ).where("bookings > 0")
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    nights = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("day", "month"))
    return (
        spans.withColumn("month", F.explode(months))
        .withColumn("nights", nights)
        .groupBy("property_id", "month")
        .agg(
            F.sum(F.col("bookings") * F.col("nights")).alias("booking_nights"),
            F.sum("nights").alias("occupied_nights"),
            F.sum(F.when(F.col("bookings") > 1, F.col("nights")).otherwise(0)).alias("double_booked_nights"),
        )
        .withColumn("occupancy", F.col("occupied_nights") / F.dayofmonth(F.last_day("month")))
    )


def source_differences(stored: DataFrame, source: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Keys that are missing from the store, deleted from the source, or changed.

    Both tables have the same columns and one row per key.  ``changed_columns`` names
    the columns that differ, NULL equalling only NULL, in table order.
    """
    compared = [c for c in source.columns if c != key]
    differing = F.concat_ws(
        ",", *(F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in compared)
    )
    finding = (
        F.when(F.col(T_MARK).isNull(), "missing").when(F.col(S_MARK).isNull(), "deleted").when(differing != "", "changed")
    )
    return (
        reconcile_join(source, stored, key)
        .select(
            F.coalesce(f"s.{key}", f"t.{key}").alias(key),
            finding.alias("finding"),
            F.when(finding == "changed", differing).alias("changed_columns"),
            F.col(f"t.{changed_at}").alias(f"stored_{changed_at}"),
            F.col(f"s.{changed_at}").alias(f"source_{changed_at}"),
        )
        .where(F.col("finding").isNotNull())
    )
