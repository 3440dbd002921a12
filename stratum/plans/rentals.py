"""Bronze, silver and gold layers of a short-term rental marketplace.

Users book properties (listings), which hosts list in destinations.  Each
function below is one dataset of the warehouse, composed from the generic
operators:

* bronze: incremental loads that add hashed keys and a load time, one per
  source; destinations are reloaded in full;
* silver: newest row per key with defaults filled, the host phone
  standardized, an upserted destination table and a Type-1 user table;
* history: Type-2 histories of users, bookings, listings and hosts;
* gold: dimension views and the booking fact table.

Stored tables go through a ``TableStore``; the names below are its table names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stratum.functions.keys import key_rank, surrogate_key
from stratum.operators.cleanse import (
    DEFAULT_TEXT,
    column_projection,
    fold_loads,
    latest_active_per_key,
    latest_per_key,
    null_default_fill,
    standardize_phone_column,
)
from stratum.operators.history import current_version_filter, scd2_check, scd2_timestamp
from stratum.operators.ingest import (
    append_above_mark,
    event_window_filter,
    load_stamp,
    missing_rows,
    restored_keys,
    surrogate_keys,
)
from stratum.operators.merge import merge_update_columns, scd1_soft_delete
from stratum.operators.quality import (
    compare_columns,
    key_constraints,
    schema_contract,
)
from stratum.operators.star import current_dimension_join, lookup_join
from stratum.sources.tables import (
    FULL_SUFFIX,
    LATE_SUFFIX,
    STATE_COLUMN,
    VERSION_ID,
    TableStore,
    seed_load,
    table_rebuild,
    view_publish,
)

# -- declared schemas ----------------------------------------------------------

#: The user source as the bronze contract declares it (order free on input).
USERS_SOURCE_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("email", StringType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
    StructField("user_type", StringType()),
    StructField("created_at", TimestampType()),
    StructField("is_business", BooleanType()),
    StructField("company_name", StringType()),
])

#: The bronze user table's ten-column contract, in output order.
BRONZE_USERS_CONTRACT = StructType([
    StructField("user_id_sk", StringType(), False),
    StructField("user_id", LongType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
    StructField("user_type", StringType()),
    StructField("is_business", BooleanType()),
    StructField("company_name", StringType()),
    StructField("email", StringType()),
    StructField("elt_load_time", TimestampType()),
    StructField("created_at", TimestampType()),
])

#: The static customer list read from CSV.
CUSTOMER_LIST_SCHEMA = StructType([
    StructField("customer_id", IntegerType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("country", StringType()),
    StructField("created_at", DateType()),
    StructField("is_active", BooleanType()),
])


@dataclass(frozen=True)
class Entity:
    """How one source is loaded, deduplicated and historized."""

    name: str
    keys: dict[str, str]
    cursor: str | None
    dedup_order: str | None = None
    silver_columns: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    history_strategy: str | None = None
    contract: StructType | None = None
    source_schema: StructType | None = None
    defaults: tuple[str, ...] = ()
    active_flag: str | None = None
    phone: str | None = None
    #: Many narrow rows: bronze and the history are stored without hashed keys, which their readers get made.
    store_ids_only: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.keys))

    @property
    def hashed(self) -> dict[str, str]:
        """The hashed keys and their ids; a key that stands for itself is none."""
        return {name: col for name, col in self.keys.items() if name != col}

    @property
    def bronze(self) -> str:
        return f"bronze.bronze_{self.name}"

    @property
    def newest(self) -> str:
        return f"silver.newest_{self.name}"

    @property
    def history(self) -> str:
        return f"silver.silver_{self.name}_scd2"


USERS = Entity(
    name="users",
    keys={"user_id_sk": "user_id"},
    cursor="created_at",
    dedup_order="created_at",
    silver_columns=("user_id_sk", "user_id", "email", "name", "country", "user_type",
                    "is_business", "company_name", "created_at", "elt_load_time"),
    tracked=("name", "country", "user_type", "is_business", "company_name", "email"),
    history_strategy="check",
    contract=BRONZE_USERS_CONTRACT,
    source_schema=USERS_SOURCE_SCHEMA,
    defaults=("email", "company_name"),
)

BOOKINGS = Entity(
    name="bookings",
    keys={"booking_id_sk": "booking_id", "user_id_sk": "user_id", "property_id_sk": "property_id"},
    cursor="created_at",
    dedup_order="updated_at",
    silver_columns=("booking_id_sk", "user_id_sk", "property_id_sk", "booking_id", "user_id",
                    "property_id", "check_in", "check_out", "guests_count", "total_amount",
                    "status", "created_at", "updated_at", "elt_load_time"),
    history_strategy="timestamp",
    store_ids_only=True,
)

PROPERTIES = Entity(
    name="properties",
    keys={"property_id_sk": "property_id", "host_id_sk": "host_id",
          "destination_id_sk": "destination_id"},
    cursor="created_at",
    dedup_order="created_at",
    silver_columns=("property_id_sk", "host_id_sk", "destination_id_sk", "property_id",
                    "host_id", "destination_id", "title", "description", "base_price",
                    "property_type", "max_guests", "bathrooms", "bedrooms",
                    "property_latitude", "property_longitude", "created_at", "elt_load_time"),
    tracked=("title", "description", "base_price", "property_type", "max_guests",
             "bathrooms", "bedrooms"),
    history_strategy="check",
)

HOSTS = Entity(
    name="hosts",
    keys={"host_id_sk": "host_id"},
    cursor="joined_at",
    dedup_order="elt_load_time",
    silver_columns=("host_id_sk", "host_id", "name", "email", "phone", "is_verified",
                    "is_active", "rating", "country", "joined_at", "elt_load_time"),
    tracked=("name", "email", "phone", "is_verified", "is_active", "rating", "country"),
    history_strategy="check",
    active_flag="is_active",
    phone="phone",
)

DESTINATIONS = Entity(
    name="destinations",
    keys={"destination_id_sk": "destination_id"},
    cursor=None,
)

ENTITIES = {e.name: e for e in (USERS, BOOKINGS, PROPERTIES, HOSTS, DESTINATIONS)}

SCD1_USERS = "silver.silver_users_scd1"
#: Columns of the Type-1 user table, in order, before ``is_active, updated_at``.
SCD1_USER_COLUMNS = ("user_id_sk", "user_id", "email", "name", "country", "user_type",
                     "created_at", "is_business", "company_name", "elt_load_time")
#: Columns whose change moves the Type-1 change stamp, in hashing order.
SCD1_USER_CHECK = ("email", "name", "country", "user_type", "is_business", "company_name")
#: Columns given a default text when NULL in the Type-1 user table.
USER_DEFAULTS = dict.fromkeys(USERS.defaults, DEFAULT_TEXT)

#: Columns of the booking fact, in order.
FACT_BOOKINGS_COLUMNS = ("booking_id_sk", "user_id_sk", "property_id_sk", "host_id_sk",
                         "destination_id_sk", "check_in", "check_out", "guests_count",
                         "base_price", "total_amount", "status", "created_at", "updated_at",
                         "elt_load_time")

#: The development target's event-time window: both ends are included.
DEV_WINDOW = (
    dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2023, 7, 8, 18, 0, 0, tzinfo=dt.timezone.utc),
)


# -- bronze ----------------------------------------------------------------------

def bronze_rows(src: DataFrame, entity: Entity, run_ts: dt.datetime) -> DataFrame:
    """Hashed keys, then the source's columns, then the load time (or the contract order)."""
    if entity.source_schema is not None:
        compare_columns(src.schema, entity.source_schema, f"bronze_{entity.name} contract")
    rows = load_stamp(surrogate_keys(src, entity.keys), run_ts)
    if entity.contract is not None:
        rows = key_constraints(schema_contract(rows, entity.contract), entity.key)
    return rows


def load_bronze(
    store: TableStore,
    src: DataFrame,
    entity: Entity,
    run_ts: dt.datetime,
    window: tuple[dt.datetime, dt.datetime] | None = None,
) -> None:
    """Incremental bronze load: append the source rows above the stored high-water mark.

    The first run (no table, or an empty one) loads every row.  Later runs keep
    rows whose cursor is strictly above the largest stored cursor; ties, late
    rows and NULL cursors are not loaded, and nothing is deduplicated.  A load
    whose columns differ from the stored table is refused before anything is
    written.
    """
    if window is not None:
        src = event_window_filter(src, entity.cursor, *window)
    if entity.store_ids_only:
        store.leave_out(entity.bronze, entity.hashed)
    append_above_mark(
        store, entity.bronze, src, entity.cursor, prepare=lambda admitted: bronze_rows(admitted, entity, run_ts)
    )


def bronze_incremental(
    store: TableStore,
    src: DataFrame,
    entity: Entity,
    run_ts: dt.datetime,
    window: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """``load_bronze``; returns the table after the load."""
    load_bronze(store, src, entity, run_ts, window)
    return store.read_appended(entity.bronze)


def bronze_full_refresh(store: TableStore, src: DataFrame, entity: Entity, run_ts: dt.datetime) -> DataFrame:
    """Replace an incremental bronze table with a complete extract; returns the table."""
    store.append(entity.bronze, bronze_rows(src, entity, run_ts), FULL_SUFFIX)
    return store.read_appended(entity.bronze)


def bronze_backfill(store: TableStore, src: DataFrame, entity: Entity, run_ts: dt.datetime) -> DataFrame:
    """Append the source rows that incremental loads missed; returns the table.

    A load above a high-water mark never sees late rows and later versions of
    rows below it.  Stored rows stay as they are, and a second backfill finds
    nothing to add.
    """
    missed = missing_rows(src, store.read_appended(entity.bronze))
    store.append(entity.bronze, bronze_rows(missed, entity, run_ts), LATE_SUFFIX)
    return store.read_appended(entity.bronze)


def bronze_destinations(store: TableStore, src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Full reload of the destination extract; each run replaces the table."""
    return table_rebuild(store, DESTINATIONS.bronze, bronze_rows(src, DESTINATIONS, run_ts))


def customer_list_load(store: TableStore, csv_path: str) -> DataFrame:
    """Load the headered customer CSV under its typed schema and store it."""
    rows = seed_load(store.spark, csv_path, CUSTOMER_LIST_SCHEMA)
    return table_rebuild(store, "bronze.bronze_customers", rows)


# -- silver ----------------------------------------------------------------------

def newest_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """The bronze row of each key that silver publishes: the newest, of hosts the newest active one.

    Rows are compared without their hashed keys, which need not be there.  Ties are
    broken as ``latest_per_key`` does, the hashed keys of other tables first.
    """
    plain = rows.drop(*entity.hashed)
    key = entity.keys[entity.key]
    others = [surrogate_key(col) for name, col in entity.hashed.items() if name != entity.key]
    ties = [key_rank(*others), *(c for c in plain.columns if c not in (key, entity.dedup_order))]
    if entity.active_flag:
        newest = latest_active_per_key(plain, key, entity.dedup_order, entity.active_flag, ties)
    else:
        newest = latest_per_key(plain, key, entity.dedup_order, ties)
    return restored_keys(newest, entity.hashed, rows.columns)


def published(newest: DataFrame, entity: Entity) -> DataFrame:
    """One bronze row of each key as silver shows it: defaults filled, phones standardized."""
    if entity.defaults:
        newest = null_default_fill(newest, entity.defaults)
    if entity.phone:
        newest = standardize_phone_column(newest, entity.phone)
    return column_projection(newest, entity.silver_columns)


def stored_newest(store: TableStore, entity: Entity) -> DataFrame:
    """``newest_rows`` of the stored bronze table, kept between runs.

    A run reads the rows loaded since the last one and the kept rows, one of each key.
    """
    fold_loads(store, entity.bronze, entity.newest, lambda rows: newest_rows(rows, entity), tuple(entity.hashed))
    return last_newest(store, entity)


def last_newest(store: TableStore, entity: Entity) -> DataFrame:
    """What the last call of ``stored_newest`` returned."""
    kept = store.read_replaced(entity.newest)
    return restored_keys(kept, entity.hashed, [*entity.hashed, *kept.columns])


def silver_users(bronze: DataFrame) -> DataFrame:
    """Newest row per user, NULL email and company name set to ``Unknown``."""
    return published(newest_rows(bronze, USERS), USERS)


def silver_bookings(bronze: DataFrame) -> DataFrame:
    """Newest version of each booking by ``updated_at``."""
    return published(newest_rows(bronze, BOOKINGS), BOOKINGS)


def silver_properties(bronze: DataFrame) -> DataFrame:
    """Newest row of each listing by ``created_at``."""
    return published(newest_rows(bronze, PROPERTIES), PROPERTIES)


def silver_hosts(bronze: DataFrame) -> DataFrame:
    """One active row per host with the phone standardized.

    Inactive rows are dropped before choosing, so a host whose newest row is
    inactive keeps an older active one, and a host with no active row is absent.
    """
    return published(newest_rows(bronze, HOSTS), HOSTS)


def silver_destinations(store: TableStore, bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert of destinations: ``description`` and a change stamp; nothing is deleted."""
    name = "silver.silver_destinations"
    merged = merge_update_columns(
        store.read_replaced(name), bronze, DESTINATIONS.key,
        update_cols=["description"], check_cols=["description"], run_ts=run_ts,
    )
    return table_rebuild(store, name, merged)


def silver_users_scd1(
    store: TableStore,
    bronze: DataFrame,
    run_ts: dt.datetime,
    dedupe_later_runs: bool = True,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Type-1 users with an active flag and a change stamp.

    The first run stores bronze as it is.  Later runs merge one row per user
    (the newest, when ``dedupe_later_runs``), since an ambiguous match is refused.
    ``newest`` has these rows where they are already known.
    """
    prev = store.read_replaced(SCD1_USERS)
    src = bronze
    if prev is not None and dedupe_later_runs:
        src = newest if newest is not None else newest_rows(bronze, USERS)
    merged = scd1_soft_delete(
        prev, src.select(*SCD1_USER_COLUMNS), USERS.key, SCD1_USER_COLUMNS, SCD1_USER_CHECK,
        USER_DEFAULTS, run_ts, check_unique=not dedupe_later_runs,
    )
    return table_rebuild(store, SCD1_USERS, merged)


# -- history ---------------------------------------------------------------------

def extend_history(
    store: TableStore,
    entity: Entity,
    silver: DataFrame,
    run_ts: dt.datetime,
    hard_deletes: bool = True,
    writer: str | None = None,
) -> DataFrame:
    """Apply one run of an entity's Type-2 history and store it; returns the rows it has written.

    ``writer`` names the run in the store, so that a repeated one can be told.
    """
    staged = _history_run(entity, silver, run_ts, *store.history_state(entity.history)[:2], hard_deletes)
    if entity.store_ids_only:
        store.leave_out(entity.history, entity.hashed | {VERSION_ID: entity.keys[entity.key]})
    store.replace_history(entity.history, staged, writer)
    return staged


def _history_run(
    entity: Entity,
    silver: DataFrame,
    run_ts: dt.datetime,
    open_prev: DataFrame | None,
    closed_prev: DataFrame | None,
    hard_deletes: bool,
    changes_only: bool = False,
) -> DataFrame:
    if open_prev is None and closed_prev is not None:
        open_prev = closed_prev.limit(0)
    if entity.history_strategy == "timestamp":
        return scd2_timestamp(open_prev, closed_prev, silver, entity.key, "updated_at",
                              run_ts, hard_deletes, entity.hashed, changes_only)
    return scd2_check(open_prev, closed_prev, silver, entity.key, entity.tracked,
                      run_ts, hard_deletes, entity.hashed, changes_only)


def follow_loads(
    store: TableStore,
    entity: Entity,
    run_ts: dt.datetime,
    loads: Sequence[str] | None = None,
) -> DataFrame:
    """One run of an entity's history over its bronze table; returns the rows it has written.

    The newest row of a key changes only when bronze gains a row of it.  So the run
    takes the keys in the loads since the last run, chooses anew among all their
    bronze rows and writes the versions that open or close.  The first run and the
    one after a full refresh take every key, and close those that have vanished.
    ``loads`` are the bronze loads that the run shall see, by default all.
    """
    loads = store.loads(entity.bronze) if loads is None else loads
    bronze, folded = store.read_loads(entity.bronze, loads), store.last_writer(entity.history)
    if folded not in loads:
        return extend_history(store, entity, published(newest_rows(bronze, entity), entity), run_ts, writer=loads[-1])
    new = loads[loads.index(folded) + 1 :]
    if not new:
        return _history_run(entity, published(newest_rows(bronze, entity), entity), run_ts, None, None, False).limit(0)
    key = entity.keys[entity.key]
    touched = store.read_loads(entity.bronze, new).select(F.col(key).alias("touched"))

    def among(rows: DataFrame) -> DataFrame:
        return rows.join(touched, F.col(key).eqNullSafe(F.col("touched")), "left_semi")

    silver = published(newest_rows(among(bronze), entity), entity)
    changes = _history_run(entity, silver, run_ts, *store.history_state(entity.history, among)[:2], False, True)
    store.change_history(entity.history, changes, new[-1])
    return changes


def snapshot(
    store: TableStore,
    entity: Entity,
    silver: DataFrame,
    run_ts: dt.datetime,
    hard_deletes: bool = True,
    writer: str | None = None,
) -> DataFrame:
    """``extend_history``; returns all versions."""
    staged = extend_history(store, entity, silver, run_ts, hard_deletes, writer)
    history = store.read_history(entity.history)
    return history if history is not None else staged.drop(STATE_COLUMN).limit(0)


# -- gold ------------------------------------------------------------------------

def dim_users(history: DataFrame, current_only: bool = True) -> DataFrame:
    """User dimension as the view ``dim_users``: current versions, or all of them."""
    return view_publish(current_version_filter(history, current_only), "dim_users")


def dim_properties(silver: DataFrame) -> DataFrame:
    """Listing dimension as the view ``dim_properties`` over silver listings."""
    return view_publish(silver, "dim_properties")


def dim_hosts(silver: DataFrame) -> DataFrame:
    """Host dimension as the view ``dim_hosts`` over silver hosts."""
    return view_publish(silver, "dim_hosts")


def dim_destinations(silver: DataFrame) -> DataFrame:
    """Destination dimension as the view ``dim_destinations``."""
    return view_publish(silver, "dim_destinations")


def dim_users_table(store: TableStore, silver: DataFrame, enabled: bool = False) -> DataFrame | None:
    """Optional physical copy of silver users as ``gold.dim_users_py``; off by default."""
    if not enabled:
        return None
    return table_rebuild(store, "gold.dim_users_py", silver)


def fct_bookings(
    bookings: DataFrame,
    properties: DataFrame,
    hosts: DataFrame,
    destinations: DataFrame,
) -> DataFrame:
    """One row per open booking version, with its current listing, host and destination.

    Bookings are left-joined to the open listing version, the listing to its
    host's open version and to the destination table.  Because the host and
    destination joins key on listing columns only, the listing side is
    assembled first (listings, hosts and destinations are small next to
    bookings) and the large booking side is shuffled once, by its listing's id and
    without hashed keys.  A booking of an
    unknown listing keeps its row with NULL host, destination and price; a
    destination stored twice gives two rows.
    """
    listing = current_version_filter(properties).select(
        F.col("property_id").alias("l_property_id"),
        F.col("host_id_sk").alias("l_host_id_sk"),
        F.col("destination_id_sk").alias("l_destination_id_sk"),
        F.col("base_price").alias("l_base_price"),
    )
    listing = current_dimension_join(listing, hosts, "l_host_id_sk", "host_id_sk", [], prefix="h_")
    listing = lookup_join(listing, destinations, "l_destination_id_sk", "destination_id_sk", [], prefix="d_")
    fact = current_version_filter(bookings).join(
        listing, F.col("property_id").eqNullSafe(F.col("l_property_id")), "left"
    )
    return fact.select(
        *[surrogate_key(col).alias(name) for name, col in BOOKINGS.keys.items()],
        F.col("h_host_id_sk").alias("host_id_sk"),
        F.col("d_destination_id_sk").alias("destination_id_sk"),
        "check_in", "check_out", "guests_count",
        F.col("l_base_price").alias("base_price"),
        "total_amount", "status", "created_at", "updated_at", "elt_load_time",
    )


def store_fct_bookings(store: TableStore, fact: DataFrame) -> DataFrame:
    """Replace ``gold.fct_bookings`` in full and return the stored rows."""
    return table_rebuild(store, "gold.fct_bookings", fact)
