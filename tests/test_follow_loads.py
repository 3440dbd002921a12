"""History runs that follow the loads of bronze write changes only, and equal runs over every row."""

import datetime as dt

import pytest

from stratum.operators import scd2_check
from stratum.plans import jobs
from stratum.plans import rentals as R
from stratum.plans import warehouse
from stratum.session import new_run_folder
from stratum.sources import TableStore

DAYS = [dt.datetime(2023, month, 1, tzinfo=dt.timezone.utc) for month in (7, 8, 9, 10)]


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("entity", [R.USERS, R.BOOKINGS, R.PROPERTIES, R.HOSTS], ids=lambda entity: entity.name)
def test_following_loads_equals_whole_runs(spark, sf0001, entity):
    followed, whole = (TableStore(spark, new_run_folder(spark, name)) for name in ("followed", "whole"))
    sources = warehouse.read_sources(spark, sf0001)
    for n, day in enumerate(DAYS):
        src = getattr(warehouse.sources_as_of(sources, day), entity.name)
        R.load_bronze(followed, src, entity, day)
        R.follow_loads(followed, entity, day)
        bronze = R.bronze_incremental(whole, src, entity, day)
        R.snapshot(whole, entity, R.published(R.newest_rows(bronze, entity), entity), day)
        if n == 1:
            followed.compact_history(entity.history)
    assert rows_of(followed.read_history(entity.history)) == rows_of(whole.read_history(entity.history))
    assert rows_of(followed.read_history_open(entity.history)) == rows_of(whole.read_history_open(entity.history))


def test_a_run_writes_only_versions_that_open_or_close(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "changes"))
    users = spark.read.parquet(f"{sf0001}/src_users.parquet").where("user_id IS NOT NULL")
    written = []
    write = store._write
    store._write = lambda df, path, *partitions: write(df, path, *partitions) or written.append(path)
    warehouse.replay_history(store, R.USERS, lambda run_ts: warehouse.as_of(users, "created_at", run_ts, True), DAYS)
    rows = [spark.read.parquet(path).count() for path in written if "scd2" in path]
    history = store.read_history(R.USERS.history)
    closed = history.where("record_end_date IS NOT NULL").count()
    assert len(rows) == len(DAYS) and sum(rows) == history.count() + closed


def test_a_version_opened_again_at_the_same_time_stays_open(spark):
    """Two runs at one time give the closed and the new version the same id."""
    store, rows = TableStore(spark, new_run_folder(spark, "same-time")), "k string, a string"
    for value in ("x", "y"):
        open_rows, closed_rows, _ = store.history_state("h")
        src = spark.createDataFrame([("k1", value)], rows)
        staged = scd2_check(open_rows, closed_rows, src, "k", ["a"], DAYS[0], changes_only=value == "y")
        (store.change_history if value == "y" else store.replace_history)("h", staged)
    assert [r["a"] for r in store.read_history_open("h").collect()] == ["y"]
    assert store.read_history("h").count() == 2


def test_a_full_refresh_closes_vanished_keys(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "refreshed"))
    users = spark.read.parquet(f"{sf0001}/src_users.parquet").where("user_id IS NOT NULL")
    R.load_bronze(store, users, R.USERS, jobs.RUN_TS)
    R.follow_loads(store, R.USERS, jobs.RUN_TS)
    R.bronze_full_refresh(store, users.where("user_id % 2 = 0"), R.USERS, jobs.NEXT_DAY)
    R.follow_loads(store, R.USERS, jobs.NEXT_DAY)
    assert store.read_history_open(R.USERS.history).where("user_id % 2 <> 0").isEmpty()
