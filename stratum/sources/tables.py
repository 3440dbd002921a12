"""Reading sources and seeds, and storing tables between runs.

Tables live under one root folder as ``<root>/<namespace>/<table>``.  Three
layouts cover every kind of table the pipeline keeps:

* **append** tables (incremental bronze loads) keep the rows of each load in a
  folder of their own, ``load=<time>-<number>``.  Readers take the folders that
  carry Spark's ``_SUCCESS`` marker, so a load is seen as a whole or not at all,
  wherever it was interrupted.  A full refresh is a load that ends in ``-full``;
  readers start from the newest one.  Rows added below the high-water mark are a
  load that ends in ``-late``.
* **replaced** tables (full reloads, merged silver tables, gold tables, check
  results) keep each committed state in its own numbered folder ``v=000001``,
  ``v=000002``, ...  Readers take the newest folder carrying Spark's
  ``_SUCCESS`` marker, so a failed or running write is never seen and the
  previous state stays readable.  A write never overwrites or deletes: it
  always takes the next unused number.
* **history** tables (Type-2 dimensions) are replaced tables whose versions are
  split by a ``state`` partition into ``open`` and ``closed`` rows.  Only the
  open rows of the newest version are current; closed rows are immutable and
  accumulate across versions.  A run therefore rewrites only the open rows,
  which are one per key, and appends the rows it closes, in one atomic write.
  A run that knows which keys may have changed writes *changes* only, in a folder
  ``v=000002-changes.<writer>``: the versions it opens and those it closes.  Open
  rows are then those of the newest whole state and of the changes since, less
  the versions that a later change has closed.
  ``compact_history`` writes every closed row so far as one ``base`` partition,
  and readers start from the newest base.

A table can leave hashed keys and version ids out of its files (``leave_out``).  They
hardly compress, and on narrow rows take more room than all else.  Readers of the store get
every column, as these are made from the ids.  What a reader sees is noted in the files.

Folders are listed through Hadoop's FileSystem API, so the same code runs on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratum.functions.keys import scd_id, surrogate_key

VERSION_PREFIX = "v="
STATE_COLUMN = "state"
LOAD_PREFIX = "load="
#: Compression of stored tables.  Half the bytes of a hashed key are redundant, which Snappy does not find.
COMPRESSION = "zstd"
FULL_SUFFIX, LATE_SUFFIX = "-full", "-late"
CHANGES_PREFIX = "changes."
VERSION_ID, VERSION_START = "record_scd_id", "record_start_date"
#: Metadata of a file's first column: the table's name, the columns that its readers see, and the left out keys with their ids.
SHOWN = "shown"


def source_scan(
    spark: SparkSession, location: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read a source table from a path or, without a path separator, the catalog."""
    if "/" not in location and fmt == "parquet" and schema is None:
        return spark.table(location)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def seed_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV file under an explicit schema.

    Quoted text may hold line breaks, and a quote mark in it is doubled.  An
    empty field is NULL, text is not trimmed, dates are ``YYYY-MM-DD`` and a
    line that does not parse under the schema fails the read instead of turning
    into NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def view_publish(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL readers as a view, without copying it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class TableStore:
    """Parquet tables under one root folder; see the module notes for layouts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the tables this store wrote; reading with a known schema
        # skips Spark's footer-reading schema inference job.
        self._schemas: dict[str, StructType] = {}
        self._left_out: dict[str, dict[str, str]] = {}
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        # A task of a history run keeps a file for open and one for closed rows.  At this number of files
        # (0 by default) Spark sorts the rows by state instead, which spills wide rows to disk.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 3)

    # -- schemas -------------------------------------------------------------
    def _remember(self, name: str, schema: StructType) -> None:
        fields = [StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields if f.name != STATE_COLUMN]
        self._schemas[name] = StructType(fields)

    def _read(self, name: str, *paths: str) -> DataFrame:
        reader = self.spark.read
        schema = self._schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if schema is None:
            self._schemas[name] = df.schema
        shown = self._shown(name, df.schema)
        return df.select(*[self._made(c, shown["keys"]) for c in shown["columns"]]) if shown else df

    # -- columns that are not stored -----------------------------------------
    def leave_out(self, name: str, keys: Mapping[str, str]) -> None:
        """Keep hashed keys out of the files of a table that is yet to be stored.

        ``keys`` maps each to the id that it is the ``surrogate_key`` of.  ``VERSION_ID``
        stands for the version ids of the key made from its id.  A table that
        has been stored stays as it is.
        """
        self._left_out[name] = dict(keys)

    @staticmethod
    def _shown(name: str, schema: StructType) -> dict | None:
        """What the files note about the table's columns; a note that came along from another table is none."""
        shown = schema.fields[0].metadata.get(SHOWN) if schema.fields else None
        return shown if shown and shown["table"] == name else None

    @staticmethod
    def _made(column: str, keys: Mapping[str, str]) -> Column:
        if column not in keys:
            return F.col(column)
        key = surrogate_key(keys[column])
        return (scd_id(key, VERSION_START) if column == VERSION_ID else key).alias(column)

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        """The columns of ``df`` that go into the table's files, with the note for its readers."""
        schema = self._schemas.get(name)
        shown = self._shown(name, schema) if schema else None
        keys = self._left_out.get(name) if schema is None else shown and shown["keys"]
        if not keys:
            return df
        columns = [c for c in df.columns if c != STATE_COLUMN]
        stored = df.drop(*keys)
        return stored.withMetadata(stored.columns[0], {SHOWN: {"table": name, "columns": columns, "keys": keys}})

    @staticmethod
    def _write(df: DataFrame, path: str, *partitions: str) -> None:
        df.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(*partitions).parquet(path)

    # -- paths ---------------------------------------------------------------
    def location(self, name: str) -> str:
        """Folder of ``namespace.table`` (or of a bare table name)."""
        return f"{self.root}/{name.replace('.', '/')}"

    def _glob(self, pattern: str) -> list[list[str]]:
        """The parts of every path that matches; one call fetches them all, however many there are."""
        hadoop = self.spark.sparkContext._jvm.org.apache.spark.deploy.SparkHadoopUtil.get()
        found = hadoop.globPath(self._Path(pattern)).mkString("\n")
        return [path.split("/") for path in found.split("\n") if path]

    def _versions(self, name: str) -> tuple[list[int], dict[int, str]]:
        """Version numbers in use, and the folder of each committed version.

        A version folder is ``v=<number>``, with ``-<writer>`` if its writer gave a
        name.  An unfinished write keeps its number, so nothing is ever
        overwritten.  Two glob listings answer the question, however many
        versions there are.
        """
        loc = self.location(name)
        used, committed = set(), {}
        for *_, folder in self._glob(f"{loc}/{VERSION_PREFIX}*"):
            used.add(self._number(folder))
        for *_, folder, _ in self._glob(f"{loc}/{VERSION_PREFIX}*/_SUCCESS"):
            committed.setdefault(self._number(folder), folder)
        return sorted(used), dict(sorted(committed.items()))

    @staticmethod
    def _number(folder: str) -> int:
        return int(folder[len(VERSION_PREFIX):].split("-")[0])

    @staticmethod
    def _writer(folder: str) -> str:
        return folder.partition("-")[2]

    def _next_folder(self, name: str, writer: str | None) -> str:
        used, _ = self._versions(name)
        folder = f"{VERSION_PREFIX}{(used[-1] if used else 0) + 1:06d}"
        return f"{folder}-{writer}" if writer else folder

    def has_written(self, name: str, writer: str) -> bool:
        """True when a state stored under this writer's name has been committed."""
        return any(folder.endswith(f"-{writer}") for folder in self._versions(name)[1].values())

    def exists(self, name: str) -> bool:
        """True once the table has a committed state."""
        return bool(self.loads(name) or self._versions(name)[1])

    # -- append tables -------------------------------------------------------
    def loads(self, name: str) -> list[str]:
        """Names of the committed loads that make up the table, oldest first."""
        found = self._glob(f"{self.location(name)}/{LOAD_PREFIX}*/_SUCCESS")
        loads = sorted(load for *_, load, _ in found)
        start = max((n for n, load in enumerate(loads) if load.endswith(FULL_SUFFIX)), default=0)
        return loads[start:]

    def append(self, name: str, df: DataFrame, suffix: str = "") -> None:
        """Add rows to an append table, creating it on the first call.

        With ``FULL_SUFFIX``, the rows take the place of all earlier loads.  With
        ``LATE_SUFFIX``, they may lie below the high-water mark.
        """
        load = f"{LOAD_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{suffix}"
        df = self._as_stored(name, df)
        self._write(df, f"{self.location(name)}/{load}")
        self._remember(name, df.schema)

    def read_loads(self, name: str, loads: list[str]) -> DataFrame | None:
        """The rows of some loads of an append table; None without a load."""
        return self._read(name, *(f"{self.location(name)}/{load}" for load in loads)) if loads else None

    def read_appended(self, name: str) -> DataFrame | None:
        return self.read_loads(name, self.loads(name))

    def marking_loads(self, name: str) -> list[str]:
        """The loads that hold the high-water mark: the newest one above the mark, and late ones since.

        Every other load lay above all before it, so older ones need no reading.
        """
        loads = self.loads(name)
        newest = max((n for n, load in enumerate(loads) if not load.endswith(LATE_SUFFIX)), default=0)
        return loads[newest:]

    # -- replaced tables -----------------------------------------------------
    def replace(self, name: str, df: DataFrame, writer: str | None = None) -> None:
        """Store ``df`` as the table's next state, optionally under its writer's name.

        A writer that may repeat itself, such as a stream's batch, gives a name
        and asks ``has_written`` first.
        """
        folder = self._next_folder(name, writer)
        self._write(df, f"{self.location(name)}/{folder}")
        self._remember(name, df.schema)

    def last_writer(self, name: str) -> str | None:
        """The name that the writer of the table's newest state gave, if any."""
        committed = self._versions(name)[1]
        return self._writer(committed[max(committed)]).removeprefix(CHANGES_PREFIX) or None if committed else None

    def read_replaced(self, name: str) -> DataFrame | None:
        committed = self._versions(name)[1]
        if not committed:
            return None
        return self._read(name, f"{self.location(name)}/{committed[max(committed)]}")

    def read(self, name: str) -> DataFrame | None:
        """Current state of an append or replaced table; None before the first write."""
        appended = self.read_appended(name)
        return appended if appended is not None else self.read_replaced(name)

    # -- history tables ------------------------------------------------------
    def replace_history(self, name: str, staged: DataFrame, writer: str | None = None) -> None:
        """Commit a history run: ``staged`` carries a ``state`` column, open or closed.

        The open rows replace the current ones; the closed rows are added to the
        closed rows of every earlier committed version.  One write commits both.
        """
        folder = self._next_folder(name, writer)
        staged = self._as_stored(name, staged)
        self._write(staged, f"{self.location(name)}/{folder}", STATE_COLUMN)
        self._remember(name, staged.schema)

    def change_history(self, name: str, changes: DataFrame, writer: str = "") -> None:
        """Commit the versions that a run has opened or closed; all others stay as they are."""
        self.replace_history(name, changes, f"{CHANGES_PREFIX}{writer}")

    def compact_history(self, name: str) -> None:
        """Gather every open and every closed row in one folder each, so that readers list few.

        It rewrites the whole history, so it is a call of its own and no part of a run.
        """
        open_rows, closed_rows, _ = self.history_state(name)
        if closed_rows is None and open_rows is None:
            return
        parts = [(closed_rows, "base"), (open_rows, "open")]
        staged = [rows.withColumn(STATE_COLUMN, F.lit(state)) for rows, state in parts if rows is not None]
        self.replace_history(name, reduce(DataFrame.unionByName, staged), self.last_writer(name))

    def _history_paths(self, name: str) -> tuple[list[str], list[str], list[str]]:
        """Folders of open rows, of closed rows, and those of the latter that may close some of the open ones.

        Open rows are in the newest whole state and the changes since, closed rows in
        the newest base and the parts after it.
        """
        committed = self._versions(name)[1]
        loc = self.location(name)
        states: dict[str, set[str]] = {}
        for *_, folder, state in self._glob(f"{loc}/{VERSION_PREFIX}*/{STATE_COLUMN}=*"):
            states.setdefault(folder, set()).add(state.partition("=")[2])

        def folders(state: str, above: int) -> list[str]:
            return [f"{loc}/{f}/{STATE_COLUMN}={state}" for n, f in committed.items() if n > above and state in states.get(f, ())]

        whole = max((n for n, f in committed.items() if not self._writer(f).startswith(CHANGES_PREFIX)), default=0)
        base = max((n for n, f in committed.items() if "base" in states.get(f, ())), default=0)
        closed = folders("base", base - 1) + folders("closed", base)
        return folders("open", whole - 1), closed, folders("closed", whole)

    def _read_open(self, name: str, paths: list[str], closing: list[str], among: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Rows of ``paths`` whose version no later run has closed."""
        if not paths:
            return None
        if not closing:
            return among(self._read(name, *paths))
        run = F.regexp_extract("_metadata.file_path", f".*/{VERSION_PREFIX}([0-9]+)[^/]*/{STATE_COLUMN}=", 1).cast("long")
        rows = among(self._read(name, *paths).withColumn("opened_by", run))
        ended = among(self._read(name, *closing).withColumn("closed_by", run)).select(F.col(VERSION_ID).alias("ended"), "closed_by")
        later = (F.col(VERSION_ID) == F.col("ended")) & (F.col("closed_by") > F.col("opened_by"))
        return rows.join(ended, later, "left_anti").drop("opened_by")

    def history_state(
        self, name: str, among: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> tuple[DataFrame | None, DataFrame | None, int]:
        """Open rows, closed rows and the number of closed-row folders, from one listing.

        ``among`` narrows the stored rows to some keys before anything else is done with them.
        """
        open_paths, closed, closing = self._history_paths(name)
        closed_rows = among(self._read(name, *closed)) if closed else None
        return self._read_open(name, open_paths, closing, among), closed_rows, len(closed)

    def closed_parts(self, name: str) -> int:
        """Number of folders a reader lists for the closed rows of a history."""
        return len(self._history_paths(name)[1])

    def history_exists(self, name: str) -> bool:
        return bool(self._versions(name)[1])

    def read_history_open(self, name: str) -> DataFrame | None:
        """Open versions of the newest committed state (None when there is none)."""
        return self.history_state(name)[0]

    def read_history_closed(self, name: str) -> DataFrame | None:
        """Every closed version committed so far (None when there is none)."""
        return self.history_state(name)[1]

    def read_history(self, name: str) -> DataFrame | None:
        """All versions, open and closed, of a history table."""
        open_rows, closed_rows, _ = self.history_state(name)
        if open_rows is None or closed_rows is None:
            return closed_rows if open_rows is None else open_rows
        return open_rows.unionByName(closed_rows)


def table_rebuild(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a table with a query's result and return the stored rows."""
    store.replace(name, df)
    return store.read_replaced(name)
