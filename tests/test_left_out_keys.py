"""Hashed keys that a table leaves out of its files and makes for its readers."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.functions.keys import surrogate_key
from stratum.plans import rentals as R
from stratum.session import new_run_folder
from stratum.sources import TableStore

DAYS = [dt.datetime(2023, 10, day, tzinfo=dt.timezone.utc) for day in (1, 2)]
BOOKING = "booking_id long, user_id long, property_id long, check_in date, check_out date, guests_count int, " \
          "total_amount double, status string, created_at timestamp, updated_at timestamp"


def rows_of(df):
    return sorted(map(repr, df.collect()))


def bookings(spark, *rows):
    day = dt.date(2023, 9, 1)
    return spark.createDataFrame([(n, u, 7, day, day, 2, 10.0, "booked", at, at) for n, u, at in rows], BOOKING)


def stored_columns(spark, store, name):
    return spark.read.option("recursiveFileLookup", True).parquet(store.location(name)).columns


def test_bookings_are_stored_without_hashes_and_read_with_them(spark):
    store = TableStore(spark, new_run_folder(spark, "left-out"))
    first = bookings(spark, (1, 5, DAYS[0]), (2, None, DAYS[0]))
    R.load_bronze(store, first, R.BOOKINGS, DAYS[0])
    R.follow_loads(store, R.BOOKINGS, DAYS[0])
    again = TableStore(spark, store.root)
    later = bookings(spark, (1, 6, DAYS[1]), (3, 5, DAYS[1]))
    R.load_bronze(again, later, R.BOOKINGS, DAYS[1])
    R.follow_loads(again, R.BOOKINGS, DAYS[1])
    made = {*R.BOOKINGS.hashed, "record_scd_id"}
    for name in (R.BOOKINGS.bronze, R.BOOKINGS.history):
        assert not made & set(stored_columns(spark, store, name))

    expected = R.bronze_rows(first, R.BOOKINGS, DAYS[0]).unionByName(R.bronze_rows(later, R.BOOKINGS, DAYS[1]))
    for reader in (again, TableStore(spark, store.root)):
        assert rows_of(reader.read_appended(R.BOOKINGS.bronze)) == rows_of(expected)
    history = rows_of(again.read_history(R.BOOKINGS.history))
    assert len(history) == 4
    again.compact_history(R.BOOKINGS.history)
    assert rows_of(TableStore(spark, store.root).read_history(R.BOOKINGS.history)) == history
    versions = again.read_history(R.BOOKINGS.history)
    version = F.md5(F.concat("booking_id_sk", F.lit("|"), F.col("record_start_date").cast("string")))
    assert versions.where((F.col("record_scd_id") == version) & (F.col("user_id_sk") == surrogate_key("user_id"))).count() == 4


def test_a_table_stored_with_its_hashes_keeps_them(spark):
    root = new_run_folder(spark, "left-out")
    rows = R.bronze_rows(bookings(spark, (1, 5, DAYS[0])), R.BOOKINGS, DAYS[0])
    TableStore(spark, root).append(R.BOOKINGS.bronze, rows)
    store = TableStore(spark, root)
    R.load_bronze(store, bookings(spark, (2, 5, DAYS[1])), R.BOOKINGS, DAYS[1])
    assert stored_columns(spark, store, R.BOOKINGS.bronze) == rows.columns
    found = TableStore(spark, root).read_appended(R.BOOKINGS.bronze)
    assert found.where(F.col("booking_id_sk") == surrogate_key("booking_id")).count() == 2
