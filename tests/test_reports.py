"""Reports on small hand-made tables."""

import datetime as dt

from stratum.functions.keys import surrogate_key
from stratum.plans import jobs
from stratum.plans.reports import destination_months, listing_months, users_as_booked


def test_destination_months_count_each_booking_once(spark):
    june, july = dt.date(2023, 6, 9), dt.date(2023, 7, 1)
    fact = spark.createDataFrame(
        [("b1", "d1", june, "confirmed", 10.0), ("b1", "d1", june, "confirmed", 10.0), ("b2", "d1", june, " Cancelled ", 5.0),
         ("b3", "d1", july, "cancelled", 5.0), ("b4", None, june, "pending", None)],
        "booking_id_sk string, destination_id_sk string, check_in date, status string, total_amount double",
    )
    names = spark.createDataFrame([("d1", "Porto"), ("d1", "Porto")], "destination_id_sk string, destination string")
    found = sorted(map(tuple, destination_months(fact, names).collect()), key=repr)
    first = june.replace(day=1)
    assert found == sorted(
        [("d1", "Porto", first, 2, 1, 10.0), ("d1", "Porto", july, 1, 1, 0.0), (None, None, first, 1, 0, 0.0)], key=repr
    )


def test_destination_months_compare_only_bookings_of_repeated_destinations(spark):
    fact = spark.createDataFrame([], "booking_id_sk string, destination_id_sk string, check_in date, status string, total_amount double")
    names = spark.createDataFrame([], "destination_id_sk string, destination string")
    plan = destination_months(fact, names)._jdf.queryExecution().optimizedPlan().toString()
    by_booking = plan.index("Aggregate [booking_id_sk")
    assert "LeftSemi" in plan[by_booking:].split("\n")[1] + plan[by_booking:].split("\n")[2]


def test_report_counts_every_booking(spark, sf0001):
    total = jobs.destination_month_report(spark, sf0001).agg({"bookings": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{sf0001}/src_bookings.parquet").select("booking_id").distinct().count()


def test_bookings_keep_the_user_of_their_time(spark):
    day = lambda n: dt.datetime(2023, 6, n)
    history = spark.createDataFrame(
        [("u1", day(1), day(5), "v1", "PT", "individual", False, None), ("u1", day(5), None, "v2", "ES", "business", True, "Co")],
        "user_id_sk string, record_start_date timestamp, record_end_date timestamp, record_scd_id string, country string, "
        "user_type string, is_business boolean, company_name string",
    )
    deliveries = spark.createDataFrame(
        [("b1", "u1", day(4)), ("b1", "u1", day(9)), ("b2", "u1", day(5)), ("b3", "u2", day(5)), ("b4", "u1", None)],
        "booking_id_sk string, user_id_sk string, created_at timestamp",
    )
    bookings = deliveries.select("booking_id_sk", "user_id_sk").distinct()
    found = {r["booking_id_sk"]: r["record_scd_id"] for r in users_as_booked(bookings, deliveries, history).collect()}
    assert found == {"b1": "v1", "b2": "v2", "b3": None, "b4": None}


def test_bookings_meet_their_users_by_id(spark):
    """Hashed keys are made from the ids, also from a missing one."""
    day = lambda n: dt.datetime(2023, 6, n)
    history = spark.createDataFrame(
        [(1, day(1), None, "v1", "PT", "individual", False, None), (None, day(1), None, "v2", "ES", "business", True, "Co")],
        "user_id long, record_start_date timestamp, record_end_date timestamp, record_scd_id string, country string, "
        "user_type string, is_business boolean, company_name string",
    )
    deliveries = spark.createDataFrame(
        [(7, 1, day(4)), (7, 1, day(2)), (None, None, day(5))], "booking_id long, user_id long, created_at timestamp"
    )
    bookings = deliveries.select("booking_id", "user_id").distinct()
    found = users_as_booked(bookings, deliveries, history, {"booking_id_sk": "booking_id", "user_id_sk": "user_id"})
    want = spark.createDataFrame([(7, 1, day(2), "v1"), (None, None, day(5), "v2")], "b long, u long, at timestamp, version string")
    want = want.select(surrogate_key("b"), surrogate_key("u"), "at", "version")
    assert sorted(map(tuple, found.select(*found.columns[:4]).collect())) == sorted(map(tuple, want.collect()))


def test_listing_months_group_changes_and_not_nights(spark):
    """Tied versions of a stay overlap, another booking takes some of their nights, and one stays for years."""
    day, now = dt.date, dt.datetime(2023, 6, 1)
    bookings = spark.createDataFrame(
        [(1, 7, day(2023, 6, 28), day(2023, 7, 2), "confirmed", now), (1, 7, day(2023, 6, 29), day(2023, 7, 3), "pending", now),
         (1, 7, day(2023, 6, 28), day(2023, 7, 2), "confirmed", now), (2, 7, day(2023, 7, 2), day(2023, 7, 4), "pending", now),
         (3, 7, day(2023, 7, 4), day(2023, 7, 4), "pending", now), (4, 8, day(2020, 1, 1), day(2023, 1, 1), "pending", None)],
        "booking_id long, property_id long, check_in date, check_out date, status string, updated_at timestamp",
    )
    found = listing_months(bookings)
    assert "sequence(check_in" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r[0], r[1]): tuple(r)[2:5] for r in found.collect()}
    assert got[7, day(2023, 6, 1)] == (3, 3, 0) and got[7, day(2023, 7, 1)] == (4, 3, 1)
    assert sum(nights for (listing, _), (nights, *_) in got.items() if listing == 8) == 1096 and len(got) == 38
