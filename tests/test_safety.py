"""Loads and builds under interruption, drift, refused merges and odd files."""

import datetime as dt
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from stratum.operators import merge_with_predicate, not_null_gate
from stratum.operators.ingest import missing_rows
from stratum.operators.quality import QualityFailure
from stratum.plans import jobs, warehouse
from stratum.plans import rentals as R
from stratum.session import new_run_folder
from stratum.sources import TableStore
from stratum.sources.tables import FULL_SUFFIX, seed_load
from stratum.streaming.loads import stream_scd2, upsert_batch_writer

UTC = dt.timezone.utc
DAYS = [dt.datetime(2023, 10, n, tzinfo=UTC) for n in (1, 2, 3)]


def _rows(df, *drop):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


def test_streams_read_a_folder_like_a_file(spark, sf0001):
    folder = new_run_folder(spark, "extract-folder")
    src = spark.read.parquet(f"{sf0001}/src_bookings.parquet")
    src.repartition(3).write.parquet(f"{folder}/src_bookings.parquet")
    for job in (jobs.bookings_stream_append, jobs.bookings_stream_upsert):
        assert job(spark, folder).count() == job(spark, sf0001).count() > 0
    history = jobs.bookings_stream_scd2(spark, folder)
    assert history.select("booking_id").distinct().count() == src.select("booking_id").distinct().count()


def test_stream_applies_every_row_to_a_table_built_by_a_batch_run(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "stream-after-batch"))
    src = spark.read.parquet(f"{sf0001}/src_bookings.parquet")
    bronze = R.bronze_incremental(store, src.where("booking_id % 2 = 0"), R.BOOKINGS, DAYS[0])
    R.snapshot(store, R.BOOKINGS, R.silver_bookings(bronze), DAYS[0])
    for run in (1, 2):
        stream = jobs._booking_stream(spark, sf0001)
        stream_scd2(stream, R.BOOKINGS, store, store.location(f"_checkpoints.run{run}"))
        found = store.read_history_open(R.BOOKINGS.history).select("booking_id").distinct().count()
        assert found == src.select("booking_id").distinct().count()


def test_equal_batch_numbers_of_two_streams_are_two_batches(spark):
    store = TableStore(spark, new_run_folder(spark, "two-streams"))
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x")], "k string, at int, status string")
    writer = lambda stream: upsert_batch_writer(store, "t.s", "k", "at", ["status"], ["k", "at", "status"], stream)
    writer("one")(rows.where("k = 'a'"), 0)
    writer("two")(rows.where("k = 'b'"), 0)
    writer("two")(rows.withColumn("status", F.lit("again")), 0)
    assert _rows(store.read_replaced("t.s")) == [("a", 1, "x"), ("b", 1, "x")]


def test_unfinished_load_is_neither_lost_nor_repeated(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "unfinished-load"))
    src = spark.read.parquet(f"{sf0001}/src_users.parquet")
    half = src.where("created_at < '2023-08-01'")
    first = R.bronze_incremental(store, half, R.USERS, DAYS[0]).count()
    # A load that died after moving some of its files leaves a folder without the marker.
    left = f"{store.location(R.USERS.bronze)}/load=99999999999999999999-dead"
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    src.limit(20).write.parquet(left)
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert store.read_appended(R.USERS.bronze).count() == first
    expected = first + src.where(F.col("created_at") > half.agg(F.max("created_at")).first()[0]).count()
    assert R.bronze_incremental(store, src, R.USERS, DAYS[1]).count() == expected


def test_build_shows_refused_merges_and_stops_on_drift(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "refusals"))
    sources = warehouse.read_sources(spark, sf0001)
    refused = []
    warehouse.build_star(store, sources, DAYS[0], refusals=refused)
    assert refused == []
    warehouse.build_star(store, sources, DAYS[1], refusals=refused)
    assert len(refused) == 1 and "destination_id_sk" in str(refused[0])
    drifted = warehouse.replace(sources, destinations=sources.destinations.withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError):
        warehouse.build_star(store, drifted, DAYS[2])


def test_failed_checks_end_the_run_after_storing(spark, sf0001):
    store, bronze = jobs._checked_bronze(spark, sf0001, "failing-run")
    with pytest.raises(QualityFailure):
        jobs.run_checks(store, bronze, jobs.USER_CHECKS, "summary")
    assert store.read_replaced("_data_quality.summary").count() == len(jobs.USER_CHECKS)


def test_standard_csv_loads_exactly(spark, tmp_path):
    # Names made up for the test, with the characters that CSV has to quote.
    text = 'id,name\n1,"Ann ""Bo"" Li"\n2,"back\\slash, comma"\n3,"two\nlines"\n4,\n'
    (tmp_path / "list.csv").write_text(text)
    rows = seed_load(spark, str(tmp_path / "list.csv"), "id int, name string").orderBy("id").collect()
    assert [r["name"] for r in rows] == ['Ann "Bo" Li', "back\\slash, comma", "two\nlines", None]


def test_not_null_gate_fails_the_write(spark):
    rows = spark.createDataFrame([(1,), (None,)], "k int")
    with pytest.raises(Exception, match="NOT NULL constraint"):
        not_null_gate(rows, "k").write.parquet(new_run_folder(spark, "gate"))


def test_merge_matches_only_rows_that_pass_the_predicate(spark):
    stored = spark.createDataFrame([("a", 1, True), ("b", 1, False)], "k string, n int, live boolean")
    source = spark.createDataFrame([("a", 2, True), ("b", 2, True)], "k string, n int, live boolean")
    merged = merge_with_predicate(stored, source, "k", F.col("live"))
    assert _rows(merged) == [("a", 2, True), ("b", 1, False), ("b", 2, True)]


def test_local_session_without_checkpoint_folder_gets_one():
    code = (
        "from stratum.session import build_session, shared_folder\n"
        "spark = build_session('local[1]')\n"
        "assert shared_folder(spark) == shared_folder(spark) != ''\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)


def test_full_refresh_replaces_earlier_loads_and_backfill_adds_only_what_is_missing(spark):
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    row = "id long, name string"
    store.append("bronze.t", spark.createDataFrame([(1, "a"), (2, None)], row))
    store.append("bronze.t", spark.createDataFrame([(3, "c")], row), FULL_SUFFIX)
    store.append("bronze.t", spark.createDataFrame([(4, None)], row))
    stored = store.read_appended("bronze.t")
    assert sorted(r["id"] for r in stored.collect()) == [3, 4]

    source = spark.createDataFrame([(3, "c"), (3, "c"), (4, None), (5, "C")], row)
    missed = missing_rows(source, stored)
    assert sorted(r["id"] for r in missed.collect()) == [3, 5]
    assert missing_rows(source, stored.unionByName(missed)).isEmpty()


def test_failed_load_ends_the_merges_after_the_last_loaded_day():
    merged = []

    def load(day):
        if day == 3:
            raise OSError("extract unreadable")
        return day

    with pytest.raises(OSError):
        warehouse.replay_days([1, 2, 3, 4], load, lambda day, loaded: merged.append(loaded))
    assert merged == [1, 2]


def test_backfill_equals_one_build_after_another(spark, sf0001):
    sources = warehouse.read_sources(spark, sf0001)
    runs = [dt.datetime(2023, 7, n, tzinfo=UTC) for n in (1, 2, 3)]
    filled, built = (TableStore(spark, new_run_folder(spark, name)) for name in ("filled", "built"))
    fact = warehouse.backfill(filled, sources, runs)
    for run_ts in runs:
        expected = warehouse.build(built, warehouse.sources_as_of(sources, run_ts), run_ts)
    assert _rows(fact) == _rows(expected)
    for entity in (R.USERS, R.BOOKINGS, R.PROPERTIES, R.HOSTS):
        assert _rows(filled.read_history(entity.history)) == _rows(built.read_history(entity.history))
    users = "silver.silver_users_scd1"
    assert _rows(filled.read_replaced(users)) == _rows(built.read_replaced(users))
