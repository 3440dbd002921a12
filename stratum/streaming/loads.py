"""Streaming bronze append, per-batch upsert and per-batch Type-2 history."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.operators.cleanse import latest_per_key
from stratum.operators.ingest import surrogate_keys
from stratum.operators.merge import upsert_columns
from stratum.plans.rentals import Entity, snapshot
from stratum.sources.tables import COMPRESSION, TableStore


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _bronze(stream: DataFrame, keys: Mapping[str, str], stamp: str) -> DataFrame:
    # In a streaming plan current_timestamp() is the micro-batch's time, so
    # every row of one micro-batch gets the same load time.
    return surrogate_keys(stream, keys).withColumn(stamp, F.current_timestamp())


def stream_append(
    stream: DataFrame,
    keys: Mapping[str, str],
    out_path: str,
    checkpoint: str,
    stamp: str = "elt_load_time",
) -> None:
    """Bronze load of newly arrived files: hashed keys and load time, appended once.

    The file sink and the checkpoint together write each source file's rows
    exactly once, also across restarts.
    """
    query = (
        _bronze(stream, keys, stamp).writeStream.format("parquet")
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_path)
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def upsert_batch_writer(
    store: TableStore,
    name: str,
    key: str,
    order: str,
    update_cols: Sequence[str],
    columns: Sequence[str],
    stream: str,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of ``stream_upsert``.

    Every batch is merged into the newest stored state, whoever stored it.  The
    new state carries the stream's id and the batch's number, so a replay of a
    batch that is already in the table changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = f"{stream}.{batch_id}"
        if store.has_written(name, writer):
            return
        latest = latest_per_key(batch, key, order).select(*columns)
        store.replace(name, upsert_columns(store.read_replaced(name), latest, key, update_cols), writer)

    return apply


def scd2_batch_writer(
    store: TableStore, entity: Entity, stream: str, columns: Sequence[str] | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of ``stream_scd2``; replays of a committed batch are skipped."""
    cols = list(columns or entity.silver_columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = f"{stream}.{batch_id}"
        if store.has_written(entity.history, writer):
            return
        latest = latest_per_key(batch, entity.key, entity.dedup_order).select(*cols)
        run_ts = dt.datetime.now(dt.timezone.utc)
        snapshot(store, entity, latest, run_ts, hard_deletes=False, writer=writer)

    return apply


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"].replace("-", "")


def _run(rows: DataFrame, writer: Callable[[str], Callable[[DataFrame, int], None]], checkpoint: str) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        writer(stream_id(batch.sparkSession, checkpoint))(batch, batch_id)

    query = (
        rows.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_upsert(
    stream: DataFrame,
    keys: Mapping[str, str],
    key: str,
    order: str,
    update_cols: Sequence[str],
    columns: Sequence[str],
    store: TableStore,
    name: str,
    checkpoint: str,
) -> None:
    """Per micro-batch: newest row per key, then an upsert of ``update_cols``.

    New keys are inserted whole; known keys get only ``update_cols``
    overwritten; nothing is deleted.  See ``upsert_batch_writer`` for replays.
    """
    _run(
        surrogate_keys(stream, keys),
        lambda stream: upsert_batch_writer(store, name, key, order, update_cols, columns, stream),
        checkpoint,
    )


def stream_scd2(
    stream: DataFrame,
    entity: Entity,
    store: TableStore,
    checkpoint: str,
    columns: Sequence[str] | None = None,
    stamp: str = "elt_load_time",
) -> None:
    """Per micro-batch: newest row per key, then one run of the entity's Type-2 history.

    A micro-batch is not the whole source, so a key missing from it is never
    closed.  Replays of a committed batch are skipped.
    """
    _run(
        _bronze(stream, entity.keys, stamp),
        lambda stream: scd2_batch_writer(store, entity, stream, columns),
        checkpoint,
    )
