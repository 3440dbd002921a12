"""Runnable jobs over a folder of extracts: one function per published dataset or check.

Each job takes a ``SparkSession`` and the folder holding the extracts
(``src_users.parquet``, ``src_bookings.parquet``, ...), keeps any state it
writes in a fresh folder under the cluster's shared checkpoint folder, and
returns the resulting DataFrame (lazily read back from storage).  Run times are
fixed per job, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.flags import positive_int_flag
from stratum.functions.phone import phone_standardize, register_phone_function
from stratum.operators.cleanse import latest_per_key
from stratum.operators.ingest import surrogate_keys
from stratum.operators.quality import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationship,
    check_summary,
    check_unique,
    raise_on_errors,
    QualityFailure,
    source_freshness,
    store_failures,
)
from stratum.plans import rentals as R
from stratum.plans import warehouse as W
from stratum.plans.reports import destination_months, listing_months, source_differences
from stratum.session import grouped_listing, new_run_folder
from stratum.sources.tables import TableStore, source_scan, table_rebuild, view_publish

UTC = dt.timezone.utc
log = logging.getLogger(__name__)

#: Run time of single-run jobs.
RUN_TS = dt.datetime(2023, 10, 1, tzinfo=UTC)
#: Run time of the day after, for reruns.
NEXT_DAY = dt.datetime(2023, 10, 2, tzinfo=UTC)
#: Run time of the full refresh a week later.
NEXT_WEEK = dt.datetime(2023, 10, 8, tzinfo=UTC)
#: Incremental loads that come before a backfill.
MONTHLY_RUNS = [dt.datetime(2023, month, 1, tzinfo=UTC) for month in (7, 8, 9, 10)]
#: Time at which the first of two incremental runs saw its extract.
FIRST_CUT = dt.datetime(2023, 8, 15, tzinfo=UTC)
#: First and last run of the daily replays.
REPLAY_FIRST = dt.datetime(2023, 6, 2, tzinfo=UTC)
REPLAY_LAST = dt.datetime(2023, 10, 2, tzinfo=UTC)
#: Freshness limits of the user source.
FRESHNESS_WARN = dt.timedelta(days=2400)
FRESHNESS_ERROR = dt.timedelta(days=4800)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, label))


def _src(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return source_scan(spark, f"{sf_dir}/src_{name}.parquet")


# -- bronze ----------------------------------------------------------------------

def _first_load(spark: SparkSession, sf_dir: str, entity: R.Entity) -> DataFrame:
    store = _store(spark, f"bronze_{entity.name}_load")
    return R.bronze_incremental(store, _src(spark, sf_dir, entity.name), entity, RUN_TS)


def bronze_users_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First load of users under the ten-column contract, with hashed key and load time."""
    return _first_load(spark, sf_dir, R.USERS)


def bronze_bookings_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First load of bookings with hashed booking, user and listing keys."""
    return _first_load(spark, sf_dir, R.BOOKINGS)


def bronze_properties_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First load of listings with hashed listing, host and destination keys."""
    return _first_load(spark, sf_dir, R.PROPERTIES)


def bronze_hosts_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First load of hosts with a hashed host key; the cursor is ``joined_at``."""
    return _first_load(spark, sf_dir, R.HOSTS)


def bronze_destinations_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full reload of destinations; a reload replaces the table."""
    store = _store(spark, "bronze_destinations_reload")
    return R.bronze_destinations(store, _src(spark, sf_dir, "destinations"), RUN_TS)


def bronze_bookings_dev_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First booking load restricted to the development event-time window."""
    store = _store(spark, "bronze_bookings_dev_window")
    return R.bronze_incremental(store, _src(spark, sf_dir, "bookings"), R.BOOKINGS, RUN_TS,
                                window=R.DEV_WINDOW)


def bronze_users_rerun_unchanged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A second run on an unchanged user extract appends nothing."""
    store = _store(spark, "bronze_users_rerun")
    src = _src(spark, sf_dir, "users")
    R.bronze_incremental(store, src, R.USERS, RUN_TS)
    return R.bronze_incremental(store, src, R.USERS, NEXT_DAY)


def _two_runs(spark: SparkSession, sf_dir: str, entity: R.Entity) -> DataFrame:
    """Run 1 sees the extract as of ``FIRST_CUT``; run 2 the whole extract."""
    store = _store(spark, f"bronze_{entity.name}_second_run")
    src = _src(spark, sf_dir, entity.name)
    R.bronze_incremental(store, W.as_of(src, entity.cursor, FIRST_CUT, False), entity, FIRST_CUT)
    return R.bronze_incremental(store, src, entity, RUN_TS)


def bronze_users_second_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second user load: only rows above the stored ``created_at`` mark are appended."""
    return _two_runs(spark, sf_dir, R.USERS)


def bronze_bookings_second_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second booking load above the stored ``created_at`` mark."""
    return _two_runs(spark, sf_dir, R.BOOKINGS)


def bronze_properties_second_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second listing load above the stored ``created_at`` mark."""
    return _two_runs(spark, sf_dir, R.PROPERTIES)


def bronze_hosts_second_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second host load above the stored ``joined_at`` mark."""
    return _two_runs(spark, sf_dir, R.HOSTS)


def _monthly_bookings(store: TableStore, src: DataFrame) -> None:
    """Load bookings on the first of each month, each time from the extract as it stood then."""
    changed = src.withColumn("changed_at", F.coalesce("updated_at", "created_at"))
    for run_ts in MONTHLY_RUNS:
        R.load_bronze(store, W.as_of(changed, "changed_at", run_ts, True).drop("changed_at"), R.BOOKINGS, run_ts)


def bronze_bookings_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings after monthly loads and a backfill of the rows they missed."""
    store, src = _store(spark, "bronze_bookings_backfill"), _src(spark, sf_dir, "bookings")
    _monthly_bookings(store, src)
    return R.bronze_backfill(store, src, R.BOOKINGS, NEXT_DAY)


def bookings_source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings that monthly loads have missed, or that a later complete extract lacks or shows changed."""
    store, src = _store(spark, "bookings_source_audit"), _src(spark, sf_dir, "bookings")
    _monthly_bookings(store, src)
    newest = lambda rows: latest_per_key(rows.select(*src.columns), "booking_id", "updated_at")
    stored = newest(store.read_appended(R.BOOKINGS.bronze))
    return source_differences(stored, newest(_src(spark, sf_dir, "bookings_later")), "booking_id", "updated_at")


# -- silver ----------------------------------------------------------------------

def silver_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest bronze row per user with defaults for NULL email and company name."""
    return R.silver_users(bronze_users_load(spark, sf_dir))


def silver_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest bronze version of each booking."""
    return R.silver_bookings(bronze_bookings_load(spark, sf_dir))


def silver_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest bronze row of each listing."""
    return R.silver_properties(bronze_properties_load(spark, sf_dir))


def silver_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One active bronze row per host with a standardized phone."""
    return R.silver_hosts(bronze_hosts_load(spark, sf_dir))


def host_phone_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct raw host phone and its standard form (NULL when invalid)."""
    phones = _src(spark, sf_dir, "hosts").select("phone").distinct()
    return phones.select("phone", phone_standardize("phone").alias("phone_formatted"))


def phone_format_sql_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the SQL catalog function ``udfs.phn_number_format`` to every host row."""
    fn = register_phone_function(spark)
    view_publish(_src(spark, sf_dir, "hosts"), "src_hosts")
    return spark.sql(f"SELECT host_id, phone, {fn}(phone) AS phone_formatted FROM src_hosts")


def positive_int_flag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Positive-integer flags for the capacity fields of every listing row.

    Listing capacities arrive as free values; each is taken as text and
    flagged 1 when it spells a positive integer, else 0.
    """
    src = _src(spark, sf_dir, "properties")
    return src.select(
        "property_id",
        positive_int_flag("max_guests").alias("max_guests_flag"),
        positive_int_flag("bedrooms").alias("bedrooms_flag"),
        positive_int_flag("bathrooms").alias("bathrooms_flag"),
    )


def silver_destinations_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First destination merge: every bronze row stamped with the run time."""
    store = _store(spark, "silver_destinations_first_run")
    bronze = R.bronze_destinations(store, _src(spark, sf_dir, "destinations"), RUN_TS)
    return R.silver_destinations(store, bronze, RUN_TS)


def silver_destinations_rerun_repeated_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A rerun whose extract repeats a key is refused and leaves the table as it was."""
    store = _store(spark, "silver_destinations_repeated")
    src = _src(spark, sf_dir, "destinations")
    R.silver_destinations(store, R.bronze_destinations(store, src, RUN_TS), RUN_TS)
    try:
        R.silver_destinations(store, R.bronze_destinations(store, src, NEXT_DAY), NEXT_DAY)
    except ValueError:
        pass
    return store.read_replaced("silver.silver_destinations")


def silver_users_scd1_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First Type-1 user run: every bronze row, active, stamped with the run time."""
    store = _store(spark, "silver_users_scd1_first_run")
    bronze = R.bronze_incremental(store, _src(spark, sf_dir, "users"), R.USERS, RUN_TS)
    return R.silver_users_scd1(store, bronze, RUN_TS)


# -- history ---------------------------------------------------------------------

def _first_history(spark: SparkSession, sf_dir: str, entity: R.Entity, make_silver) -> DataFrame:
    store = _store(spark, f"{entity.name}_scd2_first_run")
    bronze = R.bronze_incremental(store, _src(spark, sf_dir, entity.name), entity, RUN_TS)
    return R.snapshot(store, entity, make_silver(bronze), RUN_TS)


def users_scd2_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First run of the user history: one open version per user."""
    return _first_history(spark, sf_dir, R.USERS, R.silver_users)


def bookings_scd2_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First run of the booking history, versioned by each booking's ``updated_at``."""
    return _first_history(spark, sf_dir, R.BOOKINGS, R.silver_bookings)


def properties_scd2_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First run of the listing history: one open version per listing."""
    return _first_history(spark, sf_dir, R.PROPERTIES, R.silver_properties)


def hosts_scd2_first_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First run of the host history: one open version per host with an active row."""
    return _first_history(spark, sf_dir, R.HOSTS, R.silver_hosts)


def bookings_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking history after a later, complete extract has replaced bronze bookings.

    Bookings missing from the later extract are closed, and the fact is rebuilt
    from the versions that remain open.
    """
    store = _store(spark, "bookings_full_refresh")
    sources = W.read_sources(spark, sf_dir)
    W.build_star(store, sources, RUN_TS)
    later = replace(sources, bookings=_src(spark, sf_dir, "bookings_later"))
    W.build_star(store, later, NEXT_WEEK, refresh_bookings=True)
    return store.read_history(R.BOOKINGS.history)


# -- gold ------------------------------------------------------------------------

def dim_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listing dimension view over silver listings."""
    return R.dim_properties(silver_properties(spark, sf_dir))


def dim_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The host dimension view over silver hosts."""
    return R.dim_hosts(silver_hosts(spark, sf_dir))


def dim_destinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The destination dimension view over the merged destination table."""
    return R.dim_destinations(silver_destinations_first_run(spark, sf_dir))


def dim_users_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The optional physical user table, with the switch turned on."""
    store = _store(spark, "dim_users_table")
    bronze = R.bronze_incremental(store, _src(spark, sf_dir, "users"), R.USERS, RUN_TS)
    return R.dim_users_table(store, R.silver_users(bronze), enabled=True)


def fct_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking fact after a first load of bookings, listings, hosts and destinations."""
    store = _store(spark, "fct_bookings")
    return W.build_star(store, W.read_sources(spark, sf_dir), RUN_TS)


def warehouse_build_dev_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full first build where each incremental load keeps only the development window."""
    store = _store(spark, "warehouse_build_dev_window")
    return W.build(store, W.read_sources(spark, sf_dir), RUN_TS, window=R.DEV_WINDOW)


# -- data quality ----------------------------------------------------------------

def _checked_bronze(spark: SparkSession, sf_dir: str, label: str) -> tuple[TableStore, DataFrame]:
    store = _store(spark, label)
    return store, R.bronze_incremental(store, _src(spark, sf_dir, "users"), R.USERS, RUN_TS)


def _stored_check(store: TableStore, name: str, failures: DataFrame) -> DataFrame:
    return store_failures(store, name, failures)


USER_CHECKS = (
    ("not_null_bronze_users_user_id", "error", lambda b: check_not_null(b, "user_id")),
    ("unique_bronze_users_user_id", "error", lambda b: check_unique(b, "user_id")),
    ("accepted_values_bronze_users_user_type", "warn",
     lambda b: check_accepted_values(b, "user_type", ["individual", "business"])),
    ("accepted_values_bronze_users_is_business", "warn",
     lambda b: check_accepted_values(b, "is_business", [True, False])),
)


def users_not_null_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze user rows with a NULL ``user_id``, stored for audit."""
    store, bronze = _checked_bronze(spark, sf_dir, "users_not_null_check")
    return _stored_check(store, USER_CHECKS[0][0], USER_CHECKS[0][2](bronze))


def users_unique_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each ``user_id`` held by more than one bronze row, with its count."""
    store, bronze = _checked_bronze(spark, sf_dir, "users_unique_check")
    return _stored_check(store, USER_CHECKS[1][0], USER_CHECKS[1][2](bronze))


def users_accepted_user_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``user_type`` values outside individual and business, with counts."""
    store, bronze = _checked_bronze(spark, sf_dir, "users_accepted_user_type")
    return _stored_check(store, USER_CHECKS[2][0], USER_CHECKS[2][2](bronze))


def users_accepted_is_business(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``is_business`` values other than true and false, with counts."""
    store, bronze = _checked_bronze(spark, sf_dir, "users_accepted_is_business")
    return _stored_check(store, USER_CHECKS[3][0], USER_CHECKS[3][2](bronze))


def run_checks(
    store: TableStore, bronze: DataFrame, checks, summary_name: str, fail_on_error: bool = True
) -> DataFrame:
    """Run named checks: store each one's failures, then their summary.

    With ``fail_on_error`` the run ends with ``QualityFailure`` when an
    error-severity check failed (after everything is stored for audit).
    """
    stored = [
        Check(name, severity, _stored_check(store, name, make(bronze)))
        for name, severity, make in checks
    ]
    summary = table_rebuild(store, f"_data_quality.{summary_name}", check_summary(stored))
    if fail_on_error:
        raise_on_errors(summary.collect())
    return summary


def _summary_of_run(store: TableStore, bronze: DataFrame, checks, summary_name: str) -> DataFrame:
    """The stored summary of a test run, also when the run ended as failed."""
    try:
        return run_checks(store, bronze, checks, summary_name)
    except QualityFailure as failure:
        log.warning("%s", failure)
        return store.read_replaced(f"_data_quality.{summary_name}")


def users_test_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four bronze user checks: failure count and pass, warn or error per check.

    Each check's failures are stored for audit.  ``run_checks`` ends a scheduled
    run as failed; this report returns the stored summary either way.
    """
    store, bronze = _checked_bronze(spark, sf_dir, "users_test_summary")
    return _summary_of_run(store, bronze, USER_CHECKS, "summary")


def gated_users_build(store: TableStore, src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load users, test them, and only then update their history and ``dim_users``.

    A failed error-severity test ends the run with ``QualityFailure``: the loaded
    bronze rows and the stored test results stay, the history and the view are as
    before.  Warnings stop nothing.
    """
    bronze = R.bronze_incremental(store, src, R.USERS, run_ts)
    run_checks(store, bronze, USER_CHECKS, "summary")
    return R.dim_users(R.snapshot(store, R.USERS, R.silver_users(bronze), run_ts))


#: Accepted booking statuses, exactly as written.
BOOKING_STATUSES = ["pending", "confirmed", "cancelled", "completed"]

BOOKING_CHECKS = (
    ("not_null_bronze_bookings_booking_id", "error", lambda b: check_not_null(b, "booking_id")),
    ("not_null_bronze_bookings_created_at", "warn", lambda b: check_not_null(b, "created_at")),
    ("not_null_bronze_bookings_updated_at", "warn", lambda b: check_not_null(b, "updated_at")),
    ("accepted_values_bronze_bookings_status", "warn",
     lambda b: check_accepted_values(b, "status", BOOKING_STATUSES)),
)


def bookings_test_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data tests on bronze bookings: failure count and pass, warn or error per check.

    A NULL booking id is an error; a missing creation or update time and a
    status outside the four known values (case and blanks count) are warnings.
    Each check's failures are stored for audit.
    """
    store = _store(spark, "bookings_test_summary")
    bronze = R.bronze_incremental(store, _src(spark, sf_dir, "bookings"), R.BOOKINGS, RUN_TS)
    return _summary_of_run(store, bronze, BOOKING_CHECKS, "bookings_summary")


def users_source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age of the newest user ``created_at`` in the development window, graded."""
    return source_freshness(
        _src(spark, sf_dir, "users"), "created_at", RUN_TS, FRESHNESS_WARN, FRESHNESS_ERROR,
        window=R.DEV_WINDOW,
    )


# -- reports ---------------------------------------------------------------------

def destination_month_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly bookings, cancellations and revenue per destination from a first build."""
    store = _store(spark, "destination_month_report")
    fact = W.build_star(store, W.read_sources(spark, sf_dir), RUN_TS)
    return destination_months(fact, store.read_replaced("silver.silver_destinations"))


# -- daily replays ---------------------------------------------------------------

def bookings_daily_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily incremental booking loads replayed over the whole span.

    Each run sees the bookings updated before it; versions and late rows at or
    below the stored ``created_at`` mark never reach bronze.
    """
    store = _store(spark, "bookings_daily_replay")
    src = _src(spark, sf_dir, "bookings")
    with grouped_listing(spark):
        W.replay_days(
            W.daily_runs(REPLAY_FIRST, REPLAY_LAST),
            lambda run_ts: R.bronze_incremental(
                store, W.as_of(src, "updated_at", run_ts, True), R.BOOKINGS, run_ts),
        )
        return store.read_appended(R.BOOKINGS.bronze)


def users_daily_history_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily user load, deduplication and history replayed over the whole span."""
    store = _store(spark, "users_daily_history_replay")
    src = _src(spark, sf_dir, "users")
    with grouped_listing(spark):
        W.replay_history(
            store, R.USERS, lambda run_ts: W.as_of(src, "created_at", run_ts, True), W.daily_runs(REPLAY_FIRST, REPLAY_LAST)
        )
        return store.read_history(R.USERS.history)


def hosts_daily_history_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily host load, active-row choice and history replayed over the whole span."""
    store = _store(spark, "hosts_daily_history_replay")
    src = _src(spark, sf_dir, "hosts")
    with grouped_listing(spark):
        W.replay_history(
            store, R.HOSTS, lambda run_ts: W.as_of(src, "joined_at", run_ts, False), W.daily_runs(REPLAY_FIRST, REPLAY_LAST)
        )
        return store.read_history(R.HOSTS.history)


def warehouse_daily_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole build run once a day over the span; the booking fact after the last run."""
    store = _store(spark, "warehouse_daily_replay")
    with grouped_listing(spark):
        return W.backfill(store, W.read_sources(spark, sf_dir), W.daily_runs(REPLAY_FIRST, REPLAY_LAST))


def listing_month_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nights sold, occupancy and double bookings per listing and month."""
    return listing_months(_src(spark, sf_dir, "bookings"))


#: Ids that one bronze table takes from another: referring table and column, table and column referred to.
RELATIONSHIPS = (
    (R.BOOKINGS, "user_id", R.USERS, "user_id"),
    (R.BOOKINGS, "property_id", R.PROPERTIES, "property_id"),
    (R.PROPERTIES, "host_id", R.HOSTS, "host_id"),
    (R.PROPERTIES, "destination_id", R.DESTINATIONS, "destination_id"),
)


def bronze_relationships_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids that bookings and listings refer to but no bronze table has, stored for audit."""
    store = _store(spark, "bronze_relationships_check")
    sources = W.read_sources(spark, sf_dir)
    bronze = dict(zip(R.ENTITIES, W.concurrently(*[
        lambda e=entity: R.bronze_incremental(store, getattr(sources, e.name), e, RUN_TS) if e.cursor
        else R.bronze_destinations(store, sources.destinations, RUN_TS)
        for entity in R.ENTITIES.values()
    ])))
    failures = [
        check_relationship(bronze[child.name], col, bronze[parent.name], parent_col)
        .select(F.lit(f"{child.name}.{col}").alias("relationship"), "missing_id", "referring_rows")
        for child, col, parent, parent_col in RELATIONSHIPS
    ]
    return _stored_check(store, "relationships_bronze", reduce(DataFrame.unionByName, failures))


# -- streams ---------------------------------------------------------------------

#: Columns kept by the streaming booking-status upsert, in order.
BOOKING_STATUS_COLUMNS = ("booking_id_sk", "booking_id", "user_id", "property_id", "check_in",
                          "check_out", "guests_count", "total_amount", "status", "created_at",
                          "updated_at")


def _booking_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    from stratum.streaming.loads import file_stream

    schema = _src(spark, sf_dir, "bookings").schema
    # A pattern finds the extract as one file and as a folder of part files.
    return file_stream(spark, f"{sf_dir}/src_bookings.parque[t]", schema)


def bookings_stream_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze bookings loaded as a file stream until no file is left."""
    from stratum.streaming.loads import stream_append

    store = _store(spark, "bookings_stream_append")
    out = store.location("bronze.bronze_bookings")
    stream_append(_booking_stream(spark, sf_dir), R.BOOKINGS.keys, out,
                  store.location("_checkpoints.bronze_bookings"))
    return spark.read.parquet(out)


def bookings_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streaming upsert of booking status and ``updated_at``, newest row per booking per batch."""
    from stratum.streaming.keyed import append_changes, current_rows, upserted_rows

    store, name = _store(spark, "bookings_stream_upsert"), "silver.booking_status"
    rows = surrogate_keys(_booking_stream(spark, sf_dir), {"booking_id_sk": "booking_id"})
    rows = rows.select(*BOOKING_STATUS_COLUMNS, F.current_timestamp().alias("arrival"))
    merged = upserted_rows(rows, "booking_id_sk", "updated_at", ["status", "updated_at"], "arrival")
    append_changes(merged, store, name, store.location("_checkpoints.booking_status"))
    return current_rows(store, name, "booking_id_sk").select(*BOOKING_STATUS_COLUMNS)


def bookings_stream_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streaming Type-2 booking history; absence from a micro-batch closes nothing."""
    from stratum.streaming.keyed import append_changes, opened_versions, version_history

    store, entity = _store(spark, "bookings_stream_scd2"), R.BOOKINGS
    rows = surrogate_keys(_booking_stream(spark, sf_dir), entity.keys)
    rows = rows.withColumn("elt_load_time", F.current_timestamp()).select(*entity.silver_columns)
    versions = opened_versions(rows, entity.key, entity.dedup_order, "elt_load_time", entity.hashed)
    append_changes(versions, store, entity.history, store.location("_checkpoints.bookings_scd2"))
    return version_history(store, entity.history, entity.key, entity.hashed)
