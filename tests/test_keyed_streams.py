"""Streams that keep their keys in the state store, against merges run batch by batch."""

import pytest
from pyspark.sql import functions as F

from stratum.operators import surrogate_keys
from stratum.plans import jobs
from stratum.plans import rentals as R
from stratum.session import new_run_folder
from stratum.sources import TableStore
from stratum.streaming import (
    append_changes,
    compact_rows,
    current_rows,
    file_stream,
    opened_versions,
    scd2_batch_writer,
    upsert_batch_writer,
    upserted_rows,
    version_history,
)


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    """Bookings in three batches; versions of one booking arrive in any order, some without a time."""
    rows = spark.read.parquet(f"{sf0001}/src_bookings.parquet").where("booking_id % 5 = 0")
    third = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
    folder = new_run_folder(spark, "stream-input")
    rows.withColumn("n", third).repartition(1).write.partitionBy("n").parquet(folder)
    return folder, rows.schema


def delivered(spark, batches, number):
    folder, schema = batches
    return spark.read.schema(schema).parquet(f"{folder}/n={number}")


def run(spark, batches, store, name, changes):
    """One run of the stream for each batch, as restarts from one checkpoint; the last finds nothing new."""
    folder, schema = batches
    for number in (0, 1, 2, 2):
        pattern = f"{folder}/n={{{','.join(map(str, range(number + 1)))}}}"
        append_changes(changes(file_stream(spark, pattern, schema)), store, name, store.location("_checkpoint"))


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_upserts_equal_merges_batch_by_batch(spark, batches):
    store = TableStore(spark, new_run_folder(spark, "keyed"))
    columns, keys = jobs.BOOKING_STATUS_COLUMNS, {"booking_id_sk": "booking_id"}
    update = ["status", "updated_at"]

    def changes(stream):
        rows = surrogate_keys(stream, keys).select(*columns, F.current_timestamp().alias("arrival"))
        return upserted_rows(rows, "booking_id_sk", "updated_at", update, "arrival")

    run(spark, batches, store, "streamed", changes)
    merge = upsert_batch_writer(store, "merged", "booking_id_sk", "updated_at", update, columns, "plain")
    for number in range(3):
        merge(surrogate_keys(delivered(spark, batches, number), keys).select(*columns), number)
    current = current_rows(store, "streamed", "booking_id_sk").select(*columns)
    assert rows_of(current) == rows_of(store.read_replaced("merged").select(*columns))

    loads = store.loads("streamed")
    assert len(loads) == 3
    for number, load in enumerate(loads):
        touched = delivered(spark, batches, number).select("booking_id").distinct()
        assert rows_of(store.read_loads("streamed", [load]).select("booking_id")) == rows_of(touched)
    compact_rows(store, "streamed", "booking_id_sk")
    assert len(store.loads("streamed")) == 1
    assert rows_of(current_rows(store, "streamed", "booking_id_sk").select(*columns)) == rows_of(current)


def test_versions_equal_history_runs_batch_by_batch(spark, batches):
    store, entity = TableStore(spark, new_run_folder(spark, "keyed")), R.BOOKINGS

    def stamped(rows, time):
        return surrogate_keys(rows, entity.keys).withColumn("elt_load_time", time).select(*entity.silver_columns)

    run(spark, batches, store, "streamed",
        lambda stream: opened_versions(stamped(stream, F.current_timestamp()), entity.key, "updated_at", "elt_load_time"))
    apply = scd2_batch_writer(store, entity, "plain")
    for number in range(3):
        apply(stamped(delivered(spark, batches, number), F.current_timestamp()), number)
    streamed = version_history(store, "streamed", entity.key)
    expected = store.read_history(entity.history)
    assert streamed.columns == expected.columns
    assert rows_of(streamed.drop("elt_load_time")) == rows_of(expected.drop("elt_load_time"))
    assert streamed.where("record_end_date IS NOT NULL").count() > 10


def test_the_state_of_a_history_holds_ids_only(spark, sf0001):
    rows = surrogate_keys(spark.read.parquet(f"{sf0001}/src_bookings.parquet"), R.BOOKINGS.keys)
    rows = rows.withColumn("elt_load_time", F.current_timestamp())
    versions = opened_versions(rows, R.BOOKINGS.key, "updated_at", "elt_load_time", R.BOOKINGS.keys)
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(booking_id#" in plan and "user_id_sk, " not in plan[plan.index("Exchange"):]
    assert versions.columns[: len(rows.columns)] == rows.columns
