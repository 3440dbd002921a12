"""Type-2 and Type-1 merges over several runs, against a brute-force model of the rules.

Rows are small and made up for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.functions.keys import scd_id, surrogate_key
from stratum.operators import scd1_soft_delete, scd2_check, scd2_timestamp, surrogate_keys
from stratum.plans.rentals import Entity, snapshot
from stratum.session import new_run_folder
from stratum.sources import TableStore

UTC = dt.timezone.utc
RUNS = [dt.datetime(2023, 8, d, tzinfo=UTC) for d in (1, 2, 3, 4)]
CHECKED = Entity(name="things", keys={"k": "k"}, cursor=None, tracked=("a", "b"),
                 history_strategy="check")
STAMPED = Entity(name="events", keys={"k": "k"}, cursor=None, history_strategy="timestamp")


def _naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def model_check(states, runs):
    """Brute-force check-strategy history: list of (k, a, b, start, end)."""
    versions = []
    for state, run in zip(states, runs):
        run = _naive(run)
        open_by_key = {v[0]: i for i, v in enumerate(versions) if v[4] is None}
        ids = {(v[0], v[3]) for v in versions}
        for k, (a, b) in state.items():
            i = open_by_key.get(k)
            if i is None:
                if (k, run) not in ids:
                    versions.append([k, a, b, run, None])
            elif (versions[i][1], versions[i][2]) != (a, b):
                versions[i][4] = run
                versions.append([k, a, b, run, None])
        for k, i in open_by_key.items():
            if k not in state:
                versions[i][4] = run
    return sorted((tuple(v) for v in versions), key=repr)


def run_check(spark, states):
    store = TableStore(spark, new_run_folder(spark, "history-test"))
    for state, run in zip(states, RUNS):
        rows = [(k, a, b) for k, (a, b) in state.items()]
        src = spark.createDataFrame(rows, "k string, a string, b int")
        snapshot(store, CHECKED, src, run)
    hist = store.read_history(CHECKED.history)
    if hist is None:
        return None, []
    return hist, sorted(
        ((r["k"], r["a"], r["b"], r["record_start_date"], r["record_end_date"])
         for r in hist.collect()),
        key=repr,
    )


values = st.tuples(st.sampled_from([None, "x", "y"]), st.sampled_from([None, 1, 2]))
state = st.dictionaries(st.sampled_from(["k1", "k2", "k3", "k4"]), values, max_size=4)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(states=st.lists(state, min_size=1, max_size=4))
def test_check_history_matches_model(spark, states):
    hist, got = run_check(spark, states)
    assert got == model_check(states, RUNS)
    if hist is None:
        return
    open_per_key = hist.where("record_end_date IS NULL").groupBy("k").count().where("count > 1")
    assert open_per_key.count() == 0


def test_check_history_rerun_is_idempotent(spark):
    states = [{"k1": ("x", 1), "k2": (None, None)}] * 3
    _, got = run_check(spark, states)
    assert len(got) == 2 and all(v[4] is None for v in got)


def test_versions_do_not_overlap(spark):
    states = [{"k1": ("x", 1)}, {"k1": ("y", 1)}, {}, {"k1": ("y", 1)}]
    hist, got = run_check(spark, states)
    spans = sorted(((v[3], v[4]) for v in got if v[0] == "k1"), key=lambda p: p[0])
    for (s1, e1), (s2, _) in zip(spans, spans[1:]):
        assert e1 is not None and e1 <= s2


def test_timestamp_history_returning_key_stays_closed(spark):
    store = TableStore(spark, new_run_folder(spark, "history-ts"))
    t1 = dt.datetime(2023, 7, 1, 12, tzinfo=UTC)
    one = spark.createDataFrame([("b1", "new", t1), ("b2", "new", t1)], "k string, s string, updated_at timestamp")
    snapshot(store, STAMPED, one, RUNS[0])
    snapshot(store, STAMPED, one.where("k = 'b2'"), RUNS[1])
    # b1 returns with the same updated_at, so its version id already exists
    later = one.withColumn("s", F.lit("changed"))
    snapshot(store, STAMPED, later, RUNS[2])
    rows = {(r["k"], r["s"], r["record_end_date"]) for r in store.read_history(STAMPED.history).collect()}
    assert rows == {("b1", "new", _naive(RUNS[1])), ("b2", "new", None)}


def test_timestamp_history_advances_and_ignores_nulls(spark):
    t1 = dt.datetime(2023, 7, 1, tzinfo=UTC)
    t2 = dt.datetime(2023, 7, 2, tzinfo=UTC)
    schema = "k string, s string, updated_at timestamp"
    first = spark.createDataFrame([("b1", "a", t1), ("b2", "a", t1), ("b3", "a", None)], schema)
    staged = scd2_timestamp(None, None, first, "k", "updated_at", RUNS[0])
    open_rows = staged.drop("state")
    second = spark.createDataFrame([("b1", "b", t2), ("b2", "b", t1), ("b3", "b", None)], schema)
    out = scd2_timestamp(open_rows, open_rows.limit(0), second, "k", "updated_at", RUNS[1]).collect()
    got = sorted((r["k"], r["s"], r["state"], r["record_end_date"]) for r in out)
    assert got == [
        ("b1", "a", "closed", _naive(t2)),
        ("b1", "b", "open", None),
        ("b2", "a", "open", None),
        ("b3", "a", "open", None),
    ]


def test_check_history_without_hard_deletes_keeps_missing_keys_open(spark):
    first = spark.createDataFrame([("k1", "x", 1), ("k2", "x", 1)], "k string, a string, b int")
    open_rows = scd2_check(None, None, first, "k", ["a", "b"], RUNS[0]).drop("state")
    out = scd2_check(open_rows, None, first.where("k = 'k1'"), "k", ["a", "b"], RUNS[1],
                     hard_deletes=False).collect()
    assert sorted((r["k"], r["state"]) for r in out) == [("k1", "open"), ("k2", "open")]


def test_scd1_survivorship_soft_delete_and_no_reactivation(spark):
    cols = ["k", "name", "email"]
    run1, run2, run3 = (dt.datetime(2023, 10, d, tzinfo=UTC) for d in (1, 2, 3))
    schema = "k string, name string, email string"
    src1 = spark.createDataFrame([("u1", "A", "a@x"), ("u2", "B", None), ("u3", "C", "c@x")], schema)
    t1 = scd1_soft_delete(None, src1, "k", cols, ["email", "name"], {"email": "Unknown"}, run1)
    src2 = spark.createDataFrame([("u1", None, "a@x"), ("u2", "B", None), ("u4", "D", None)], schema)
    t2 = scd1_soft_delete(t1, src2, "k", cols, ["email", "name"], {"email": "Unknown"}, run2)
    got2 = {r["k"]: (r["name"], r["email"], r["is_active"], r["updated_at"]) for r in t2.collect()}
    assert got2 == {
        "u1": ("A", "a@x", True, _naive(run2)),
        "u2": ("B", "Unknown", True, _naive(run2)),
        "u3": ("C", "c@x", False, _naive(run2)),
        "u4": ("D", "Unknown", True, None),
    }
    t2 = spark.createDataFrame(t2.collect(), t2.schema)
    t3 = scd1_soft_delete(t2, src1, "k", cols, ["email", "name"], {"email": "Unknown"}, run3)
    got3 = {r["k"]: r["is_active"] for r in t3.collect()}
    assert got3 == {"u1": True, "u2": True, "u3": False, "u4": False}
    assert t3.count() == 4


def test_compaction_keeps_every_version(spark):
    states = [{"k1": ("x", i), "k2": ("y", i % 2)} for i in range(7)]
    plain = TableStore(spark, new_run_folder(spark, "history-plain"))
    packed = TableStore(spark, new_run_folder(spark, "history-packed"))
    runs = [dt.datetime(2023, 8, d, tzinfo=UTC) for d in range(1, 8)]
    for state, run in zip(states, runs):
        src = spark.createDataFrame([(k, a, b) for k, (a, b) in state.items()], "k string, a string, b int")
        snapshot(plain, CHECKED, src, run)
        snapshot(packed, CHECKED, src, run)
        if run.day in (3, 6):
            packed.compact_history(CHECKED.history)
    a = sorted(tuple(r) for r in plain.read_history(CHECKED.history).collect())
    b = sorted(tuple(r) for r in packed.read_history(CHECKED.history).collect())
    assert a == b and len(a) == 14
    assert packed.closed_parts(CHECKED.history) <= 3


def test_run_with_unchanged_source_adds_no_version(spark):
    store = TableStore(spark, new_run_folder(spark, "history-same"))
    src = spark.createDataFrame([("k1", "x", 1)], "k string, a string, b int")
    first = snapshot(store, CHECKED, src, RUNS[0]).collect()
    assert snapshot(store, CHECKED, src, RUNS[1]).collect() == first


def test_upsert_rerun_with_same_source_changes_nothing(spark):
    from stratum.operators import merge_update_columns

    run1, run2 = (dt.datetime(2023, 10, d, tzinfo=UTC) for d in (1, 2))
    src = spark.createDataFrame([("d1", "x", None), ("d2", "y", ""), ("d3", "z", "text")],
                                "k string, name string, description string")
    first = merge_update_columns(None, src, "k", ["description"], ["description"], run1)
    first = spark.createDataFrame(first.collect(), first.schema)
    again = merge_update_columns(first, src, "k", ["description"], ["description"], run2)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_a_null_id_is_one_key_of_a_history(spark):
    """Hashed keys are made from ids after the join, where NULL must still meet NULL."""
    keys = {"k_sk": "k"}
    rows = lambda *values: surrogate_keys(spark.createDataFrame(values, "k long, a string"), keys)
    store = TableStore(spark, new_run_folder(spark, "null-id"))
    for run_ts, state in zip(RUNS, (rows((None, "x"), (1, "x")), rows((None, "x"), (1, "y")), rows((None, "z")))):
        open_rows, closed_rows, _ = store.history_state("h")
        store.replace_history("h", scd2_check(open_rows, closed_rows, state, "k_sk", ["a"], run_ts, hashed=keys))
    found = store.read_history("h")
    versions = sorted((r["k"] or 0, r["a"], r["record_end_date"] is None) for r in found.collect())
    assert versions == [(0, "x", False), (0, "z", True), (1, "x", False), (1, "y", False)]
    made = found.where(F.col("record_scd_id") != scd_id("k_sk", "record_start_date"))
    assert made.isEmpty() and found.where(F.col("k_sk") != surrogate_key("k")).isEmpty()


def test_open_and_closed_rows_are_written_without_a_sort(spark, tmp_path):
    TableStore(spark, str(tmp_path))
    spark.sql(f"CREATE TABLE by_state (n long, state string) USING parquet PARTITIONED BY (state) LOCATION '{tmp_path}/t'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_state SELECT id, IF(id % 2 = 0, 'open', 'closed') FROM range(9)").first()[0]
        assert "Sort" not in plan
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len({"open", "closed"})
    finally:
        spark.sql("DROP TABLE by_state")
