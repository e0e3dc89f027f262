"""Distributed operators against brute-force versions on made-up rows."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from creatorlens.operators.ranking import global_rank
from creatorlens.operators.versions import latest_per_key, upsert_latest
from creatorlens.plans import corrections
from creatorlens.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_rank_matches_sorting_for_any_partitioning(spark, parts):
    rng = random.Random(parts)
    rows = [(f"id{i:04d}", rng.choice([1, 2, 2, 3, None]) if i % 7 else 2) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int")
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], num_partitions=parts)
    got = {r.id: (r["rank"], r._n) for r in ranked.collect()}
    brute = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {row[0]: (i + 1, len(rows)) for i, row in enumerate(brute)}


def test_latest_version_is_idempotent_and_order_free(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("P1", 1, t0), ("P1", 5, t0 + dt.timedelta(days=3)), ("P2", 2, t0), ("P2", 2, t0), ("P3", 7, t0 + dt.timedelta(days=1))]
    schema = "performance_id string, conversions long, ingested_at timestamp"
    whole = latest_per_key(spark.createDataFrame(rows, schema), "performance_id", "ingested_at")
    expected = {("P1", 5), ("P2", 2), ("P3", 7)}
    assert {(r.performance_id, r.conversions) for r in whole.collect()} == expected
    first, second = spark.createDataFrame(rows[2:], schema), spark.createDataFrame(rows[:2], schema)
    merged = upsert_latest(upsert_latest(second, first, "performance_id", "ingested_at"), first, "performance_id", "ingested_at")
    assert {(r.performance_id, r.conversions) for r in merged.collect()} == expected


def test_stored_versions_only_move_forward(spark, tmp_path):
    from creatorlens.operators.versions import write_new_version

    t0 = dt.datetime(2024, 1, 1)
    schema = "performance_id string, conversions long, ingested_at timestamp"
    first = spark.createDataFrame([("P1", 5, t0 + dt.timedelta(days=3)), ("P2", 1, t0)], schema)
    stale = spark.createDataFrame([("P1", 1, t0), ("P2", 9, t0 + dt.timedelta(days=1))], schema)
    v1 = str(tmp_path / "v1")
    write_new_version(spark, first, "performance_id", "ingested_at", v1)
    v2 = write_new_version(spark, stale, "performance_id", "ingested_at", str(tmp_path / "v2"), current_path=v1)
    assert {(r.performance_id, r.conversions) for r in v2.collect()} == {("P1", 5), ("P2", 9)}
    assert spark.read.parquet(v1).count() == 2


def test_approximate_median_rank_is_within_one_percent(spark):
    rng = random.Random(7)
    rates = [f"{rng.uniform(0, 15):.2f}" for _ in range(3000)] + ["high", None, "4.5%"] * 10
    rows = [(f"I{i}", None, None, None, None, None, r) for i, r in enumerate(rates)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["influencers"])
    got = corrections.approx_engagement_median(df).first()[0]
    parsed = sorted(float(r) for r in rates if r not in (None, "high", "4.5%"))
    rank = sum(1 for v in parsed if v <= got)
    assert abs(rank - len(parsed) / 2) <= 0.01 * len(parsed)
    assert got in parsed and abs(got - statistics.median(parsed)) < 0.2


def test_approximate_distinct_counts_are_close_and_exact_when_small(spark):
    rows = [("big", f"I{i % 5000}") for i in range(20000)] + [("small", f"S{i % 60}") for i in range(600)] + [(None, "N1")]
    df = spark.createDataFrame(rows, "platform string, influencer_id string")
    got = {r.platform: r.influencer_count for r in corrections.approx_platform_influencer_counts(df).collect()}
    assert got["small"] == 60 and got[None] == 1
    assert abs(got["big"] - 5000) <= 0.05 * 5000


def test_exact_ratio_equals_decimal_half_up_on_random_operands(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from creatorlens.functions import exact_ratio

    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        scale = rng.choice([1, 10, 1000, 10**6, 10**12])
        rows.append((Decimal(rng.randint(-scale, scale)) / 100, Decimal(rng.randint(-scale, scale)) / 100))
    rows += [(Decimal("1.15"), Decimal("1.00")), (Decimal("0.00"), Decimal("0.00")), (Decimal("-0.05"), Decimal("0.10"))]
    df = spark.createDataFrame(rows, "n decimal(20,2), d decimal(20,2)")
    for digits in (0, 2, 4):
        got = [r[0] for r in df.select(exact_ratio("n", "d", digits, 2, 2)).collect()]
        quantum = Decimal(1).scaleb(-digits)
        for (n, d), value in zip(rows, got):
            expected = None if d == 0 else float((n / d).quantize(quantum, rounding=ROUND_HALF_UP))
            assert value == expected, (n, d, digits, value, expected)
