"""Edge cases of the generic operators on small rows built here (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions import phone_standardize, positive_int_flag, surrogate_key
from stratum.functions.keys import SURROGATE_NULL_TOKEN, scd_id
from stratum.operators import (
    Check,
    SchemaMismatch,
    check_accepted_values,
    check_summary,
    check_unique,
    event_window_filter,
    high_watermark,
    high_watermark_filter,
    latest_active_per_key,
    latest_per_key,
    merge_with_predicate,
    null_default_fill,
    schema_contract,
    schema_drift_guard,
    source_freshness,
)

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("212-555-0123", "(212) 555-0123"),
        ("+1 (415) 555-0199", "(415) 555-0199"),
        ("2120000000", "(212) 000-0000"),
        ("646.555.0101", "(646) 555-0101"),
        ("1234567890", None),
        ("22125550123", None),
        ("001-212-555-0123", None),
        ("212-555-0123 x45", None),
        ("+44 20 7946 0958", None),
        ("２１２５５５０１２３", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_phone_standardize(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "phone string")
    got = df.select(phone_standardize("phone").alias("p")).first()["p"]
    assert got == expected
    if got is not None:
        again = spark.createDataFrame([(got,)], "phone string")
        assert again.select(phone_standardize("phone")).first()[0] == got


def test_positive_int_flag(spark):
    values = ["1", "007", "42", "0", "000", "-3", "+3", "1.0", " 5", "5 ", "", None, "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(positive_int_flag("v")).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_surrogate_key_null_and_text(spark):
    df = spark.createDataFrame([(12,), (None,)], "id bigint")
    rows = df.select(surrogate_key("id").alias("k"), F.md5(F.lit("12")).alias("a"),
                     F.md5(F.lit(SURROGATE_NULL_TOKEN)).alias("b")).collect()
    assert rows[0]["k"] == rows[0]["a"]
    assert rows[1]["k"] == rows[1]["b"]


def test_scd_id_renders_utc_text(spark):
    df = spark.createDataFrame([("k", ts(2023, 10, 1)), ("k", ts(2023, 10, 1, 0, 0, 0, 120000)),
                                ("k", None)], "key string, v timestamp")
    got = [r[0] for r in df.select(scd_id("key", "v")).collect()]
    expect = [F.md5(F.lit(t)) for t in ("k|2023-10-01 00:00:00", "k|2023-10-01 00:00:00.12", "k|")]
    assert got == list(spark.range(1).select(*expect).first())


def test_high_watermark_is_strict(spark):
    stored = spark.createDataFrame([(ts(2023, 1, 1, 10),)], "c timestamp")
    mark, n = high_watermark(stored, "c")
    src = spark.createDataFrame(
        [(ts(2023, 1, 1, 9, 59),), (ts(2023, 1, 1, 10),), (ts(2023, 1, 1, 10, 1),), (None,)],
        "c timestamp")
    got = [r[0] for r in high_watermark_filter(src, mark, "c").collect()]
    assert n == 1 and got == [ts(2023, 1, 1, 10, 1).replace(tzinfo=None)]


def test_event_window_includes_both_ends(spark):
    src = spark.createDataFrame(
        [(ts(2023, 7, 8, 18),), (ts(2023, 7, 8, 18, 0, 0, 1),), (ts(2023, 7, 1),), (None,)],
        "c timestamp")
    got = event_window_filter(src, "c", ts(2023, 7, 1), ts(2023, 7, 8, 18)).count()
    assert got == 2


def test_null_default_keeps_empty_string(spark):
    df = spark.createDataFrame([(None,), ("",)], "email string")
    assert [r[0] for r in null_default_fill(df, ["email"]).collect()] == ["Unknown", ""]


def test_latest_active_keeps_older_active_row(spark):
    df = spark.createDataFrame(
        [(1, True, ts(2023, 1, 1), "old"), (1, False, ts(2023, 2, 1), "new"), (2, False, ts(2023, 1, 1), "x")],
        "k int, is_active boolean, t timestamp, v string")
    got = latest_active_per_key(df, "k", "t", "is_active").collect()
    assert [(r["k"], r["v"]) for r in got] == [(1, "old")]


def test_latest_per_key_nulls_rank_last_and_ties_are_stable(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, ts(2023, 1, 1), "b"), (2, ts(2023, 1, 1), "c"), (2, ts(2023, 1, 1), "d"),
         (3, None, "e")],
        "k int, t timestamp, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", "t").collect()}
    assert got == {1: "b", 2: "d", 3: "e"}
    again = {r["k"]: r["v"] for r in latest_per_key(df.repartition(3), "k", "t").collect()}
    assert again == got


def test_check_unique_and_accepted_values_count_values(spark):
    df = spark.createDataFrame([(1, "agency"), (1, "agency"), (1, None), (None, "individual"),
                                (None, "Business")], "id int, t string")
    uniq = check_unique(df, "id").collect()
    assert [(r["unique_field"], r["n_records"]) for r in uniq] == [(1, 3)]
    bad = sorted((r["value_field"], r["n_records"])
                 for r in check_accepted_values(df, "t", ["individual", "business"]).collect())
    assert bad == [("Business", 1), ("agency", 2)]
    summary = {r["check_name"]: (r["failures"], r["status"]) for r in check_summary([
        Check("u", "error", check_unique(df, "id")),
        Check("a", "warn", check_accepted_values(df, "t", ["individual", "business"])),
        Check("ok", "error", check_unique(df.where("id is null"), "id")),
    ]).collect()}
    assert summary == {"u": (1, "error"), "a": (2, "warn"), "ok": (0, "pass")}


def test_source_freshness_grades_and_empty_is_error(spark):
    df = spark.createDataFrame([(ts(2023, 7, 5),), (ts(2023, 7, 9),)], "c timestamp")
    now = ts(2023, 10, 1)
    row = source_freshness(df, "c", now, dt.timedelta(days=30), dt.timedelta(days=90),
                           window=(ts(2023, 7, 1), ts(2023, 7, 8, 18))).first()
    assert row["age_seconds"] == int((now - ts(2023, 7, 5)).total_seconds())
    assert row["status"] == "warn"
    empty = source_freshness(df.limit(0), "c", now, dt.timedelta(days=1), dt.timedelta(days=2)).first()
    assert empty["max_loaded_at"] is None and empty["status"] == "error"


def test_schema_contract_and_drift(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    contract = StructType([StructField("a", LongType()), StructField("b", StringType())])
    ok = spark.createDataFrame([("x", 1)], "b string, a bigint")
    assert schema_contract(ok, contract).columns == ["a", "b"]
    with pytest.raises(SchemaMismatch) as err:
        schema_contract(spark.createDataFrame([(1, 2)], "a bigint, b int"), contract)
    assert err.value.column == "b"
    with pytest.raises(SchemaMismatch) as err:
        schema_drift_guard(spark.createDataFrame([(1, "x", "y")], "a bigint, b string, c string"), ok)
    assert err.value.column == "c"


def test_merge_with_predicate_inserts_beside_failing_twin(spark):
    prev = spark.createDataFrame([(1, "a", True), (2, "b", False)], "k int, v string, live boolean")
    src = spark.createDataFrame([(1, "a2", True), (2, "b2", True), (3, "c", True)], "k int, v string, live boolean")
    got = sorted(tuple(r) for r in merge_with_predicate(prev, src, "k", F.col("live")).collect())
    assert got == [(1, "a2", True), (2, "b", False), (2, "b2", True), (3, "c", True)]


def test_seed_load_keeps_text_and_fails_on_a_bad_line(spark, tmp_path):
    from stratum.plans.rentals import CUSTOMER_LIST_SCHEMA
    from stratum.sources import seed_load

    # rows made up for the test
    good = tmp_path / "good.csv"
    good.write_text("customer_id,first_name,last_name,email,country,created_at,is_active\n"
                    "1, Ana ,Li,,Norway,2023-01-02,true\n", encoding="utf-8")
    row = seed_load(spark, str(good), CUSTOMER_LIST_SCHEMA).first()
    assert (row["customer_id"], row["first_name"], row["email"]) == (1, " Ana ", None)
    assert row["created_at"] == dt.date(2023, 1, 2) and row["is_active"] is True
    bad = tmp_path / "bad.csv"
    bad.write_text("customer_id,first_name,last_name,email,country,created_at,is_active\n"
                   "x,Bo,Ek,b@example.org,Peru,2023-01-02,true\n", encoding="utf-8")
    with pytest.raises(Exception):
        seed_load(spark, str(bad), CUSTOMER_LIST_SCHEMA).collect()


def test_quality_failure_stops_a_run(spark):
    from stratum.operators import QualityFailure, raise_on_errors

    df = spark.createDataFrame([(None,), (1,)], "id int")
    summary = check_summary([Check("nn", "error", df.where("id is null")),
                             Check("w", "warn", df.where("id = 1"))]).collect()
    with pytest.raises(QualityFailure):
        raise_on_errors(summary)
    raise_on_errors([r for r in summary if r["check_name"] == "w"])


def test_rerun_without_new_rows_writes_no_file(spark, sf0001):
    from stratum.plans import rentals as R
    from stratum.session import new_run_folder
    from stratum.sources import TableStore

    store = TableStore(spark, new_run_folder(spark, "append-nothing"))
    src = spark.read.parquet(f"{sf0001}/src_users.parquet")
    first = R.bronze_incremental(store, src, R.USERS, ts(2023, 10, 1))
    files = set(first.inputFiles())
    again = R.bronze_incremental(store, src, R.USERS, ts(2023, 10, 2))
    assert set(again.inputFiles()) == files
    assert again.count() == src.count()
