"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from stratum.operators import high_watermark_filter, latest_per_key, scd2_check, scd2_timestamp
from stratum.plans import jobs
from stratum.plans import rentals as R
from stratum.plans import warehouse as W
from stratum.session import new_run_folder
from stratum.sources import TableStore

UTC = dt.timezone.utc
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_cartesian(text: str):
    for node in (*PYTHON_NODES, "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_dedup_takes_top_one_before_the_shuffle(spark, sf001):
    bronze = jobs.bronze_bookings_load(spark, sf001)
    text = plan_text(latest_per_key(bronze, "booking_id_sk", "updated_at"))
    partial = text.index("WindowGroupLimit")
    exchange = text.index("Exchange hashpartitioning(booking_id_sk")
    # the plan prints top-down, so the partial limit below the exchange comes later
    assert "Partial" in text and "Final" in text
    assert text.rindex("WindowGroupLimit") > exchange > partial


def test_incremental_filter_reaches_the_scan(spark, sf001):
    src = spark.read.parquet(f"{sf001}/src_bookings.parquet")
    mark = dt.datetime(2023, 8, 1, tzinfo=UTC)
    text = plan_text(high_watermark_filter(src, mark, "created_at"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text


def test_watermark_reads_one_column(spark, sf001):
    stored = jobs.bronze_bookings_load(spark, sf001)
    from pyspark.sql import functions as F

    text = plan_text(stored.agg(F.max("created_at"), F.count(F.lit(1))))
    assert "ReadSchema: struct<created_at:timestamp>" in text


def test_fact_plan_shuffles_bookings_once_and_prunes(spark, sf001):
    store = TableStore(spark, new_run_folder(spark, "plan-fact"))
    W.build_star(store, W.read_sources(spark, sf001), dt.datetime(2023, 10, 1, tzinfo=UTC))
    fact = R.fct_bookings(
        store.read_history_open(R.BOOKINGS.history),
        store.read_history_open(R.PROPERTIES.history),
        store.read_history_open(R.HOSTS.history),
        store.read_replaced("silver.silver_destinations"),
    )
    text = plan_text(fact)
    assert_no_python_or_cartesian(text)
    assert text.count("Exchange hashpartitioning(property_id_sk") <= 1
    assert "PushedFilters: [IsNull(record_end_date)" in text
    assert "ReadSchema: struct<host_id_sk:string,record_end_date:timestamp>" in text


def test_history_merge_plan_has_no_python(spark, sf001):
    store = TableStore(spark, new_run_folder(spark, "plan-history"))
    bronze = R.bronze_incremental(store, jobs._src(spark, sf001, "users"), R.USERS,
                                  dt.datetime(2023, 10, 1, tzinfo=UTC))
    R.snapshot(store, R.USERS, R.silver_users(bronze), dt.datetime(2023, 10, 1, tzinfo=UTC))

    staged = scd2_check(store.read_history_open(R.USERS.history), None, R.silver_users(bronze),
                        "user_id_sk", R.USERS.tracked, dt.datetime(2023, 10, 2, tzinfo=UTC))
    text = plan_text(staged)
    assert_no_python_or_cartesian(text)
    assert "SortMergeJoin" in text or "HashJoin" in text


def test_a_history_run_shuffles_unchanged_rows_once(spark, sf0001):
    """Keys alone are compared a second time, to find those that come back."""
    store = TableStore(spark, new_run_folder(spark, "one-shuffle"))
    bronze = R.bronze_incremental(store, spark.read.parquet(f"{sf0001}/src_users.parquet"), R.USERS, jobs.RUN_TS)
    silver = R.silver_users(bronze)
    R.snapshot(store, R.USERS, silver, jobs.RUN_TS)
    R.snapshot(store, R.USERS, silver.where("user_id % 2 = 0"), jobs.NEXT_DAY)
    open_rows, closed_rows, _ = store.history_state(R.USERS.history)
    staged = scd2_check(open_rows, closed_rows, silver, R.USERS.key, R.USERS.tracked, jobs.NEXT_WEEK)
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    outer = plan[plan.index("FullOuter"):]
    assert "LeftAnti" not in plan[: plan.index("FullOuter")] and "LeftAnti" in outer


def test_bookings_are_shuffled_without_hashed_keys(spark, sf0001):
    """Deduplication, history and fact read and shuffle ids, and hash them afterwards."""
    store = TableStore(spark, new_run_folder(spark, "ids-only"))
    bronze = R.bronze_incremental(store, spark.read.parquet(f"{sf0001}/src_bookings.parquet"), R.BOOKINGS, jobs.RUN_TS)
    silver = R.silver_bookings(bronze)
    R.snapshot(store, R.BOOKINGS, silver, jobs.RUN_TS)
    open_rows = store.read_history_open(R.BOOKINGS.history)
    staged = scd2_timestamp(open_rows, None, silver, R.BOOKINGS.key, "updated_at", jobs.NEXT_DAY, hashed=R.BOOKINGS.keys)
    for rows in (silver, staged):
        text = plan_text(rows)
        assert "Exchange" in text and "_sk:string" not in text


def test_stored_tables_are_compressed_with_zstd(spark, sf0001):
    bronze = jobs.bronze_hosts_load(spark, sf0001)
    assert all(path.endswith(".zstd.parquet") for path in bronze.inputFiles())
