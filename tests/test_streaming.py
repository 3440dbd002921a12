"""Streaming loads: exactly-once file appends across restarts, and replay-safe batch merges."""

from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.plans import rentals as R
from stratum.session import new_run_folder
from stratum.sources import TableStore
from stratum.streaming import file_stream, scd2_batch_writer, stream_append, upsert_batch_writer


def test_append_restart_lands_each_file_once(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "stream-test"))
    src = spark.read.parquet(f"{sf0001}/src_bookings.parquet")
    landing, out, ckpt = (store.location(n) for n in ("landing.files", "bronze.out", "_ckpt.out"))
    first = src.where(F.col("booking_id") % 2 == 0)
    second = src.where(F.col("booking_id") % 2 == 1)
    first.coalesce(1).write.parquet(f"{landing}/a")
    stream_append(file_stream(spark, f"{landing}/a", src.schema), R.BOOKINGS.keys, out, ckpt)
    n1 = spark.read.parquet(out).count()
    stream_append(file_stream(spark, f"{landing}/a", src.schema), R.BOOKINGS.keys, out, ckpt)
    assert spark.read.parquet(out).count() == n1 == first.count()
    bronze = spark.read.parquet(out)
    assert bronze.where(F.col("elt_load_time").isNull()).count() == 0
    assert bronze.select(*src.columns).exceptAll(first).count() == 0


def test_replayed_upsert_batch_changes_nothing(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "stream-upsert"))
    rows = jobs.bronze_bookings_load(spark, sf0001).select(*jobs.BOOKING_STATUS_COLUMNS)
    apply = upsert_batch_writer(store, "silver.status", "booking_id_sk", "updated_at",
                                ["status", "updated_at"], jobs.BOOKING_STATUS_COLUMNS, "stream")
    apply(rows.where(F.col("booking_id") % 3 != 0), 0)
    apply(rows, 1)
    once = sorted(map(tuple, store.read_replaced("silver.status").collect()), key=repr)
    apply(rows.limit(5).withColumn("status", F.lit("replayed")), 1)
    again = sorted(map(tuple, store.read_replaced("silver.status").collect()), key=repr)
    assert once == again
    assert len(once) == rows.select("booking_id_sk").distinct().count()


def test_stream_history_never_closes_missing_keys(spark, sf0001):
    store = TableStore(spark, new_run_folder(spark, "stream-scd2"))
    bronze = jobs.bronze_bookings_load(spark, sf0001)
    apply = scd2_batch_writer(store, R.BOOKINGS, "stream")
    apply(bronze.where(F.col("booking_id") % 2 == 0), 0)
    apply(bronze.where(F.col("booking_id") % 2 == 1), 1)
    apply(bronze.where(F.col("booking_id") % 2 == 1).limit(3), 1)
    hist = store.read_history(R.BOOKINGS.history)
    assert hist.where("record_end_date IS NOT NULL").count() == 0
    assert hist.count() == bronze.select("booking_id").distinct().count()
    first_run = jobs.bookings_scd2_first_run(spark, sf0001).drop("elt_load_time")
    assert hist.drop("elt_load_time").exceptAll(first_run).count() == 0


def test_stream_upsert_matches_batch_dedup(spark, sf0001):
    streamed = jobs.bookings_stream_upsert(spark, sf0001)
    batch = jobs.silver_bookings(spark, sf0001).select(*jobs.BOOKING_STATUS_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
