"""Streams that keep what they know of each key in Spark's state store.

A streaming aggregation holds one key's rows as a few maxima, which Spark updates
from micro-batch to micro-batch and restores from the checkpoint after a restart.
Every micro-batch then appends only the keys it has changed; nothing stored before is
read or rewritten.  With many keys, let the state live on disk
(``spark.sql.streaming.stateStore.providerClass``, RocksDB).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.keys import key_rank, scd_id, surrogate_key
from stratum.operators.cleanse import latest_per_key
from stratum.operators.ingest import restored_keys
from stratum.sources.tables import FULL_SUFFIX, TableStore
from stratum.streaming.loads import stream_id

BATCH = "batch_id"


def upserted_rows(rows: DataFrame, key: str, order: str, update_cols: Sequence[str], arrival: str) -> DataFrame:
    """The merged row of every key that a micro-batch touches.

    The newest row by ``order`` counts in each micro-batch.  A key's first one is kept
    whole, and later ones overwrite ``update_cols``.  ``arrival`` is the micro-batch's time.
    """
    columns = [c for c in rows.columns if c not in (key, arrival)]
    when = F.unix_micros(arrival)
    newest = lambda moment: F.max(F.struct(moment.alias("moment"), order, *(c for c in columns if c != order)))
    known = rows.groupBy(key).agg(newest(-when).alias("first"), newest(when).alias("last"))
    return known.select(key, *(F.col(f"{'last' if c in update_cols else 'first'}.{c}").alias(c) for c in columns))


def opened_versions(
    rows: DataFrame, key: str, order: str, arrival: str, hashed: Mapping[str, str] = MappingProxyType({})
) -> DataFrame:
    """The versions that a micro-batch opens in a Type-2 history.

    A key's first row opens one, and later ones do when their ``order`` is above that of
    the open version.  Nothing is later than a version without that time.  ``hashed`` maps
    hashed keys to their ids; the state holds the ids alone.
    """
    known_by = hashed.get(key, key)
    columns = [c for c in rows.columns if c != known_by and c not in hashed]
    others = [surrogate_key(col) for name, col in hashed.items() if name != key]
    rest = [*([key_rank(*others).alias("others")] if others else []), *(c for c in columns if c != order)]
    moment = (-F.unix_micros(arrival)).alias("moment")
    known = rows.groupBy(known_by).agg(
        F.max(F.struct(moment, order, *rest)).alias("first"),
        F.max(F.struct(order, moment, *rest)).alias("newest"),
        F.max(arrival).alias("now"),
    )
    is_open = lambda c: F.when(F.col(f"first.{order}").isNull(), F.col(f"first.{c}")).otherwise(F.col(f"newest.{c}"))
    versions = known.select(known_by, "now", *(is_open(c).alias(c) for c in columns))
    return restored_keys(versions.where(F.col(arrival) == F.col("now")), hashed, rows.columns).select(
        *rows.columns,
        scd_id(F.col(key), F.col(order)).alias("record_scd_id"),
        F.col(order).alias("record_updated_at"),
        F.col(order).alias("record_start_date"),
    )


def append_changes(changes: DataFrame, store: TableStore, name: str, checkpoint: str) -> None:
    """Run a stream of changed rows until no input is left, one load for each micro-batch.

    A load bears the stream's id and the batch's number, so a batch that is delivered
    again is appended once.
    """

    def write(batch: DataFrame, number: int) -> None:
        mark = f"-{stream_id(batch.sparkSession, checkpoint)}.{number}"
        if not any(load.endswith(mark) for load in store.loads(name)):
            store.append(name, batch.withColumn(BATCH, F.lit(number).cast("long")), mark)

    query = (
        changes.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def current_rows(store: TableStore, name: str, key: str) -> DataFrame:
    """One row of each key: the one that the last micro-batch touching it has written."""
    return latest_per_key(store.read_appended(name), key, BATCH, tiebreak=[]).drop(BATCH)


def compact_rows(store: TableStore, name: str, key: str) -> None:
    """Store the current rows as one load, so that readers skip the changes before; a job of its own."""
    store.append(name, latest_per_key(store.read_appended(name), key, BATCH, tiebreak=[]), FULL_SUFFIX)


def version_history(
    store: TableStore, name: str, key: str, hashed: Mapping[str, str] = MappingProxyType({})
) -> DataFrame:
    """All versions; each ends when the next one of its key starts.

    ``hashed`` maps hashed keys to their ids, by which versions are then compared.
    """
    versions = store.read_appended(name).drop(BATCH)
    by_start = Window.partitionBy(hashed.get(key, key)).orderBy("record_start_date")
    following: Column = F.lead("record_start_date").over(by_start)
    if key not in hashed:
        return versions.withColumn("record_end_date", following)
    ended = versions.drop(*hashed, "record_scd_id").withColumn("record_end_date", following)
    ended = ended.withColumn("record_scd_id", scd_id(surrogate_key(hashed[key]), "record_start_date"))
    return restored_keys(ended, hashed, [*versions.columns, "record_end_date"])
