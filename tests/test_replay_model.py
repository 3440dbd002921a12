"""Day-by-day user history replay against a brute-force Python model of the same rules."""

import datetime as dt

import pyarrow.parquet as pq

from stratum.plans import rentals as R
from stratum.plans import warehouse as W
from stratum.session import new_run_folder
from stratum.sources import TableStore

UTC = dt.timezone.utc
FIRST = dt.datetime(2023, 7, 1, tzinfo=UTC)
LAST = dt.datetime(2023, 7, 10, tzinfo=UTC)
BRONZE_ORDER = ["user_id", "name", "country", "user_type", "is_business", "company_name",
                "email", "elt_load_time"]


def _naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def _desc_nulls_last(rows, col):
    rows.sort(key=lambda r: (r[col] is not None, r[col] if r[col] is not None else 0), reverse=True)


def model_replay(src_rows, runs):
    bronze, versions = [], []
    for run in runs:
        run = _naive(run)
        visible = [r for r in src_rows if r["created_at"] is None or r["created_at"] < run]
        if not bronze:
            new = visible
        else:
            marks = [r["created_at"] for r in bronze if r["created_at"] is not None]
            mark = max(marks) if marks else None
            new = [r for r in visible if mark is not None and r["created_at"] is not None
                   and r["created_at"] > mark]
        bronze += [dict(r, elt_load_time=run) for r in new]
        groups = {}
        for r in bronze:
            groups.setdefault(r["user_id"], []).append(r)
        silver = {}
        for key, rows in groups.items():
            rows = list(rows)
            for col in reversed(["created_at", *BRONZE_ORDER]):
                _desc_nulls_last(rows, col)
            best = dict(rows[0])
            best["email"] = "Unknown" if best["email"] is None else best["email"]
            best["company_name"] = "Unknown" if best["company_name"] is None else best["company_name"]
            silver[key] = best
        open_by_key = {v["user_id"]: v for v in versions if v["end"] is None}
        for key, row in silver.items():
            cur = open_by_key.get(key)
            if cur is None:
                versions.append(dict(row, start=run, end=None))
            elif any(cur[c] != row[c] for c in R.USERS.tracked):
                cur["end"] = run
                versions.append(dict(row, start=run, end=None))
        for key, cur in open_by_key.items():
            if key not in silver:
                cur["end"] = run
    return versions


def test_user_history_replay_matches_model(spark, sf001):
    table = pq.read_table(f"{sf001}/src_users.parquet").to_pylist()
    src_rows = [dict(r, created_at=_naive(r["created_at"])) for r in table]
    runs = list(W.daily_runs(FIRST, LAST))
    expected = sorted(
        ((v["user_id"], v["email"], v["country"], v["created_at"], v["elt_load_time"],
          v["start"], v["end"]) for v in model_replay(src_rows, runs)),
        key=repr,
    )

    store = TableStore(spark, new_run_folder(spark, "replay-model"))
    src = spark.read.parquet(f"{sf001}/src_users.parquet")

    W.replay_days(
        iter(runs),
        lambda run_ts: R.bronze_incremental(store, W.as_of(src, "created_at", run_ts, True), R.USERS, run_ts),
        lambda run_ts, bronze: R.snapshot(store, R.USERS, R.silver_users(bronze), run_ts),
    )
    hist = store.read_history(R.USERS.history)
    got = sorted(
        ((r["user_id"], r["email"], r["country"], r["created_at"], r["elt_load_time"],
          r["record_start_date"], r["record_end_date"]) for r in hist.collect()),
        key=repr,
    )
    assert got == expected
    assert len(got) > len({g[0] for g in got})
