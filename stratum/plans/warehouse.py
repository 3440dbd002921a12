"""The whole rental warehouse build, its reruns and day-by-day replays.

``build`` runs every dataset of ``stratum.plans.rentals`` once, in dependency
order: bronze loads, silver merges, histories, dimension views, then the fact.
Every stored table is read back from storage by the next step, so each run's
lineage starts at Parquet files and a lost executor only recomputes the stage
it was in.  Calling ``build`` again with a later run time is the next
incremental run.

``backfill`` fills a warehouse from complete extracts: it runs the build once
per day over a span, each run seeing only the rows the extract held at that time
(event time strictly before the run), exactly as daily scheduled runs would have
seen them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import AmbiguousMatch
from stratum.plans import rentals as R
from stratum.sources.tables import STATE_COLUMN, TableStore, source_scan

UTC = dt.timezone.utc
log = logging.getLogger(__name__)
#: A backfill gathers the closed rows of a history after so many runs, which keeps listings short.
COMPACT_EVERY = 20


@dataclass(frozen=True)
class RentalSources:
    """The five operational extracts and, optionally, the customer CSV file."""

    users: DataFrame
    bookings: DataFrame
    properties: DataFrame
    hosts: DataFrame
    destinations: DataFrame
    customer_csv: str | None = None


def read_sources(spark: SparkSession, folder: str, customer_csv: str | None = None) -> RentalSources:
    """Read the extracts stored as ``<folder>/src_<name>.parquet``."""
    def scan(name: str) -> DataFrame:
        return source_scan(spark, f"{folder}/src_{name}.parquet")

    return RentalSources(
        users=scan("users"), bookings=scan("bookings"), properties=scan("properties"),
        hosts=scan("hosts"), destinations=scan("destinations"), customer_csv=customer_csv,
    )


def concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps at once and return their results in order.

    Each step submits its own Spark jobs from its own thread; Spark schedules
    them side by side, so small jobs do not leave the cluster idle.  The first
    failure is raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def build_star(
    store: TableStore,
    sources: RentalSources,
    run_ts: dt.datetime,
    window: tuple[dt.datetime, dt.datetime] | None = None,
    strict: bool = False,
    refusals: list[AmbiguousMatch] | None = None,
    refresh_bookings: bool = False,
) -> DataFrame:
    """The datasets the booking fact needs, then the fact; returns the stored fact.

    With ``refresh_bookings``, the booking extract is complete and replaces bronze
    bookings; their history is kept and closes the bookings that have vanished.
    """
    def load_bookings() -> None:
        if refresh_bookings:
            R.bronze_full_refresh(store, sources.bookings, R.BOOKINGS, run_ts)
        else:
            R.load_bronze(store, sources.bookings, R.BOOKINGS, run_ts, window)

    bronze_d = concurrently(
        load_bookings,
        lambda: R.load_bronze(store, sources.properties, R.PROPERTIES, run_ts, window),
        lambda: R.load_bronze(store, sources.hosts, R.HOSTS, run_ts, window),
        lambda: R.bronze_destinations(store, sources.destinations, run_ts),
    )[3]
    silver_d, bookings, properties, hosts = concurrently(
        lambda: _destinations(store, bronze_d, run_ts, strict, refusals),
        lambda: R.follow_loads(store, R.BOOKINGS, run_ts),
        lambda: R.follow_loads(store, R.PROPERTIES, run_ts),
        lambda: R.follow_loads(store, R.HOSTS, run_ts),
    )
    return publish_fact(store, silver_d, bookings, properties, hosts)


def open_versions(store: TableStore, entity: R.Entity, run: DataFrame) -> DataFrame:
    """Open versions read from their own folder; an empty history gives no rows.

    ``run`` is what the last history run has written, which has the columns even
    when no version exists.
    """
    stored = store.read_history_open(entity.history)
    return stored if stored is not None else run.drop(STATE_COLUMN).where(F.lit(False))


def publish_fact(
    store: TableStore,
    silver_destinations: DataFrame,
    bookings: DataFrame,
    properties: DataFrame,
    hosts: DataFrame,
) -> DataFrame:
    """Rebuild ``gold.fct_bookings`` from the open versions of the three histories."""
    fact = R.fct_bookings(
        open_versions(store, R.BOOKINGS, bookings),
        open_versions(store, R.PROPERTIES, properties),
        open_versions(store, R.HOSTS, hosts),
        silver_destinations,
    )
    return R.store_fct_bookings(store, fact)


def update_users(store: TableStore, run_ts: dt.datetime) -> DataFrame:
    """The user history and, from the newest row of each user, the Type-1 user table."""
    def type_1() -> DataFrame:
        newest = R.stored_newest(store, R.USERS)
        first = not store.exists(R.SCD1_USERS)
        return R.silver_users_scd1(store, store.read_appended(R.USERS.bronze) if first else newest, run_ts, newest=newest)

    return concurrently(lambda: R.follow_loads(store, R.USERS, run_ts), type_1)[0]


def build(
    store: TableStore,
    sources: RentalSources,
    run_ts: dt.datetime,
    window: tuple[dt.datetime, dt.datetime] | None = None,
    dim_users_current_only: bool = True,
    dim_users_table: bool = False,
    strict: bool = False,
    refusals: list[AmbiguousMatch] | None = None,
) -> DataFrame:
    """One full warehouse run; returns the stored booking fact.

    Order: the five bronze loads (and the customer list), then the silver
    destination and Type-1 user merges and the four histories, then the
    dimension views and the fact, so nothing reads a history before it is
    built.  Steps of one stage are independent and run concurrently.

    The destination upsert refuses an extract whose keys repeat, since a stored
    row would match several source rows.  With ``strict`` that ends the run;
    otherwise the stored destination table is kept unchanged, the refusal is
    logged and added to ``refusals``, and the rest of the build uses the stored
    table.  Every other error, such as a drifted extract, ends the run.
    """
    loads = [
        lambda: R.load_bronze(store, sources.users, R.USERS, run_ts, window),
        lambda: R.load_bronze(store, sources.bookings, R.BOOKINGS, run_ts, window),
        lambda: R.load_bronze(store, sources.properties, R.PROPERTIES, run_ts, window),
        lambda: R.load_bronze(store, sources.hosts, R.HOSTS, run_ts, window),
        lambda: R.bronze_destinations(store, sources.destinations, run_ts),
    ]
    if sources.customer_csv:
        loads.append(lambda: R.customer_list_load(store, sources.customer_csv))
    bronze_d = concurrently(*loads)[4]

    silver_d, users_run, bookings, properties, hosts = concurrently(
        lambda: _destinations(store, bronze_d, run_ts, strict, refusals),
        lambda: update_users(store, run_ts),
        lambda: R.follow_loads(store, R.BOOKINGS, run_ts),
        lambda: R.follow_loads(store, R.PROPERTIES, run_ts),
        lambda: R.follow_loads(store, R.HOSTS, run_ts),
    )
    history = store.read_history(R.USERS.history)
    R.dim_users(history if history is not None else users_run.drop(STATE_COLUMN), dim_users_current_only)
    R.dim_properties(R.silver_properties(store.read_appended(R.PROPERTIES.bronze)))
    R.dim_hosts(R.silver_hosts(store.read_appended(R.HOSTS.bronze)))
    R.dim_destinations(silver_d)
    R.dim_users_table(store, R.published(R.last_newest(store, R.USERS), R.USERS), dim_users_table)
    return publish_fact(store, silver_d, bookings, properties, hosts)


def _destinations(store: TableStore, bronze: DataFrame, run_ts: dt.datetime, strict: bool,
                  refusals: list[AmbiguousMatch] | None) -> DataFrame:
    try:
        return R.silver_destinations(store, bronze, run_ts)
    except AmbiguousMatch as err:
        if strict:
            raise
        if refusals is not None:
            refusals.append(err)
        log.warning("destination upsert refused, stored table kept: %s", err)
        return store.read_replaced("silver.silver_destinations")


def daily_runs(first: dt.datetime, last: dt.datetime) -> Iterator[dt.datetime]:
    """Every midnight from ``first`` to ``last``, both included."""
    day = first
    while day <= last:
        yield day
        day += dt.timedelta(days=1)


def as_of(df: DataFrame, col: str, run_ts: dt.datetime, include_null: bool) -> DataFrame:
    """The rows an extract held at ``run_ts``: event time strictly before it.

    With ``include_null``, rows without an event time are held from the start.
    """
    cond = F.col(col) < F.lit(run_ts).cast("timestamp")
    if include_null:
        cond = cond | F.col(col).isNull()
    return df.where(cond)


def replay_days(
    runs: Iterable[dt.datetime],
    load: Callable[[dt.datetime], DataFrame],
    *merges: Callable[[dt.datetime, DataFrame], object],
) -> None:
    """Call ``load`` for every run time in order, and each merge with what it returned.

    The load and every merge take the runs one after the other, each in a thread
    of its own.  A day is merged as soon as it is loaded and the day before is
    merged, while later days are being loaded.  A failed load ends the merges
    after the last day that was loaded.
    """
    runs = list(runs)
    loaded = [Future() for _ in runs]

    def load_all() -> None:
        for n, run_ts in enumerate(runs):
            try:
                loaded[n].set_result(load(run_ts))
            except BaseException as err:
                for missing in loaded[n:]:
                    missing.set_exception(err)
                raise

    def merge_all(merge: Callable[[dt.datetime, DataFrame], object]) -> None:
        for run_ts, bronze in zip(runs, loaded):
            merge(run_ts, bronze.result())

    concurrently(load_all, *[partial(merge_all, merge) for merge in merges])


def replay_history(
    store: TableStore, entity: R.Entity, extract: Callable[[dt.datetime], DataFrame], runs: Iterable[dt.datetime]
) -> None:
    """Load bronze and update the history once per run time, each from the extract as it stood then."""
    runs = list(runs)

    def load(run_ts: dt.datetime) -> list[str]:
        R.load_bronze(store, extract(run_ts), entity, run_ts)
        return store.loads(entity.bronze)

    def merge(run_ts: dt.datetime, loads: list[str]) -> None:
        R.follow_loads(store, entity, run_ts, loads)
        if (runs.index(run_ts) + 1) % COMPACT_EVERY == 0:
            store.compact_history(entity.history)

    replay_days(runs, load, merge)


def backfill(store: TableStore, sources: RentalSources, runs: Iterable[dt.datetime]) -> DataFrame | None:
    """Run the whole build once per run time, each over the extracts as they stood then.

    No table reads another source's table before the gold layer, so each
    source's runs follow one another without waiting for the other sources.  The
    gold layer keeps no state: the last run publishes it.  Returns the stored
    booking fact, or None without a run.
    """
    *earlier, last = list(runs) or [None]
    if last is None:
        return None

    def replay(entity: R.Entity) -> None:
        update = update_users if entity is R.USERS else partial(R.follow_loads, entity=entity)
        for n, run_ts in enumerate(earlier, start=1):
            R.load_bronze(store, getattr(sources_as_of(sources, run_ts), entity.name), entity, run_ts)
            update(store=store, run_ts=run_ts)
            if n % COMPACT_EVERY == 0:
                store.compact_history(entity.history)

    def replay_destinations() -> None:
        for run_ts in earlier:
            _destinations(store, R.bronze_destinations(store, sources.destinations, run_ts), run_ts, False, None)

    concurrently(*[partial(replay, entity) for entity in (R.USERS, R.BOOKINGS, R.PROPERTIES, R.HOSTS)], replay_destinations)
    return build(store, sources_as_of(sources, last), last)


def sources_as_of(sources: RentalSources, run_ts: dt.datetime) -> RentalSources:
    """Extracts as they stood at ``run_ts``.

    Users and listings by ``created_at``, bookings by ``updated_at`` and hosts
    by ``joined_at``; rows without that time are held from the start.
    Destinations are a full extract and are taken whole.
    """
    return replace(
        sources,
        users=as_of(sources.users, "created_at", run_ts, True),
        bookings=as_of(sources.bookings, "updated_at", run_ts, True),
        properties=as_of(sources.properties, "created_at", run_ts, True),
        hosts=as_of(sources.hosts, "joined_at", run_ts, True),
    )
