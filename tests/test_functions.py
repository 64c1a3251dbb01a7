"""Scalar helpers, sampling and range joins against brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from rivulet.functions.scalar import (decimal_or_null, hash_sample, is_json_object, iso_date_or_null, regexp_sanitize,
                                      sanitize_columns, utc_date)
from rivulet.operators.joins import interval_inner_join
from rivulet.plans.ads import click_through_daily
from rivulet.sources.kafka import kafka_options


def test_iso_dates(spark):
    vals = ["2024-02-29", "2023-02-29", "2024-03-01 00:00:00", "2024-03-01T10:00", "01-03-2024",
            "n/a", "", None, " 2024-03-01"]
    df = spark.createDataFrame([(v,) for v in vals], "s STRING")
    got = [r[0] for r in df.select(iso_date_or_null("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 3, 1), dt.date(2024, 3, 1),
                   None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t TIMESTAMP")
    assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Broker Number` INT, `Fax-No` INT")
    assert sanitize_columns(df).columns == ["Broker_Number", "Fax_No"]
    with pytest.raises(ValueError):
        sanitize_columns(spark.createDataFrame([(1, 2)], "`a b` INT, `a-b` INT"))


def test_hash_sample_keeps_copies_together(spark):
    rows = [(i % 500, i % 7) for i in range(20000)]
    df = spark.createDataFrame(rows, "a INT, b INT")
    kept = df.where(hash_sample(0.1, ["a", "b"], 42))
    n = df.count()
    assert abs(kept.count() - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 10 + 0.1 * n * 0.5
    groups = kept.groupBy("a", "b").count().collect()
    assert all(g["count"] == n // 3500 or g["count"] == n // 3500 + 1 for g in groups)
    assert sorted(kept.collect()) == sorted(df.where(hash_sample(0.1, ["a", "b"], 42)).collect())


def _times(rng, n):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return [base + dt.timedelta(milliseconds=rng.randrange(0, 600_000)) for _ in range(n)]


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(3)
    left = [(rng.choice([1, 2, 3, None]), t) for t in _times(rng, 300)]
    right = [(rng.choice([1, 2, 3]), t) for t in _times(rng, 200)]
    # exact bounds and one millisecond outside them
    left.append((9, dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)))
    right += [(9, dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)),
              (9, dt.datetime(2024, 3, 1, 0, 1, tzinfo=dt.timezone.utc)),
              (9, dt.datetime(2024, 3, 1, 0, 1, 0, 1000, tzinfo=dt.timezone.utc))]
    l_df = spark.createDataFrame(left, "lk BIGINT, lt TIMESTAMP")
    r_df = spark.createDataFrame(right, "rk BIGINT, rt TIMESTAMP")
    got = interval_inner_join(l_df.withColumnRenamed("lk", "k"), r_df.withColumnRenamed("rk", "k"),
                              key="k", left_time="lt", right_time="rt", lower_seconds=0, upper_seconds=60)
    got_rows = sorted((r["lt"], r["rt"]) for r in got.collect())
    want = sorted((lt, rt) for lk, lt in left for rk, rt in right
                  if lk is not None and lk == rk and lt <= rt <= lt + dt.timedelta(seconds=60))
    norm = [(a.replace(tzinfo=None), b.replace(tzinfo=None)) for a, b in want]
    assert [(a.replace(tzinfo=None), b.replace(tzinfo=None)) for a, b in got_rows] == norm


def test_click_through_daily_brute_force(spark):
    rng = random.Random(5)
    imps = [(rng.choice([1, 2]), t, t) for t in _times(rng, 100)]
    imps += imps[:5]
    clicks = [(rng.choice([1, 2, 3]), t, t) for t in _times(rng, 40)]
    i_df = spark.createDataFrame(imps, "adId BIGINT, impressionTime TIMESTAMP, received_at TIMESTAMP")
    c_df = spark.createDataFrame(clicks, "adId BIGINT, clickTime TIMESTAMP, received_at TIMESTAMP")
    got = {(r["adId"], r["day"]): (r["impressions"], r["clicked"]) for r in click_through_daily(i_df, c_df).collect()}
    distinct = {(a, t) for a, t, _ in imps}
    want = {}
    for a, t in distinct:
        hit = any(ca == a and t <= ct <= t + dt.timedelta(minutes=1) for ca, ct, _ in clicks)
        k = (a, t.date())
        n, c = want.get(k, (0, 0))
        want[k] = (n + 1, c + int(hit))
    assert got == want


def test_whole_json_objects_only(spark):
    texts = ['{"a": 1}', ' {} ', '[{"a": 1}]', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": ', '1', '', None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True, True] + [False] * 7


def test_text_to_numbers_and_names(spark):
    df = spark.createDataFrame([(" 12.345 ", "a-b c.d"), ("n/a", "é1"), (None, None)], "n STRING, s STRING")
    got = df.select(decimal_or_null("n"), regexp_sanitize("s")).collect()
    assert [tuple(r) for r in got] == [(Decimal("12.35"), "a_b_c_d"), (None, "_1"), (None, None)]


def test_message_bus_options():
    got = kafka_options("host:9093", "telemetry", sasl_jaas_config="made up for the test", max_offsets_per_trigger=500)
    assert got["failOnDataLoss"] == "true" and got["maxOffsetsPerTrigger"] == "500" and got["subscribe"] == "telemetry"
    assert got["kafka.security.protocol"] == "SASL_SSL" and got["startingOffsets"] == "earliest"
    assert "kafka.sasl.jaas.config" not in kafka_options("host:9092", "telemetry")
