"""The newest row of each key, kept between runs and fed with newly loaded rows only."""

import datetime as dt

import pytest

from stratum.operators.ingest import high_watermark
from stratum.plans import rentals as R
from stratum.plans import warehouse
from stratum.session import new_run_folder
from stratum.sources import TableStore

DAYS = [dt.datetime(2023, month, 1, tzinfo=dt.timezone.utc) for month in (7, 8, 9, 10)]


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("entity", [R.USERS, R.BOOKINGS, R.PROPERTIES, R.HOSTS], ids=lambda entity: entity.name)
def test_runs_equal_a_full_recompute_and_read_new_loads_only(spark, sf0001, entity):
    store = TableStore(spark, new_run_folder(spark, "newest"))
    sources = warehouse.read_sources(spark, sf0001)
    for day in DAYS:
        before = set(store.loads(entity.bronze))
        R.load_bronze(store, getattr(warehouse.sources_as_of(sources, day), entity.name), entity, day)
        read = []
        take = store.read_loads
        store.read_loads = lambda name, loads: read.extend(loads) or take(name, loads)
        newest = R.stored_newest(store, entity)
        store.read_loads = take
        assert not before & set(read)
        assert rows_of(newest) == rows_of(R.newest_rows(store.read_appended(entity.bronze), entity))


def test_late_rows_and_full_refreshes_are_folded_in(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "newest"))
    users = spark.read.parquet(f"{sf0001}/src_users.parquet").where("user_id IS NOT NULL")
    R.load_bronze(store, users.where("user_id % 2 = 0"), R.USERS, DAYS[0])
    R.stored_newest(store, R.USERS)
    R.bronze_backfill(store, users, R.USERS, DAYS[1])
    newest = R.stored_newest(store, R.USERS)
    assert newest.count() == users.select("user_id").distinct().count()
    assert R.stored_newest(store, R.USERS).inputFiles() == newest.inputFiles()
    R.bronze_full_refresh(store, users.where("user_id % 3 = 0"), R.USERS, DAYS[2])
    assert R.stored_newest(store, R.USERS).where("user_id % 3 <> 0").isEmpty()


def test_the_mark_needs_no_older_loads(spark):
    """Loads above the mark, a backfill below and above it, and a refresh."""
    store = TableStore(spark, new_run_folder(spark, "mark"))
    load = lambda *values: spark.createDataFrame([(v,) for v in values], "c long")
    whole = lambda: high_watermark(store.read_appended("t"), "c")[0]
    marked = lambda: high_watermark(store.read_loads("t", store.marking_loads("t")), "c")[0]
    for values, suffix in [((1, None, 3), ""), ((5, 9), ""), ((2, 4), "-late"), ((12,), "-late"), ((20,), ""), ((7, 8), "-full"), ((None,), "-late")]:
        store.append("t", load(*values), suffix)
        assert marked() == whole()
        assert len(store.marking_loads("t")) <= 3
