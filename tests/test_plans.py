"""Plan shape: filters reach the scan, no Python evaluation, no window over raw rows in one task."""

import pytest
from pyspark.sql import functions as F

from creatorlens.operators import cleaning, quality
from creatorlens.plans import audience, jobs
from creatorlens.plans.warehouse import Warehouse
from creatorlens.schemas import RAW_SCHEMAS
from plans_util import plan_text


def test_reports_run_without_python_evaluation(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for name in ("total_revenue", "campaign_maturity_curve", "rfm_campaign_segments", "engagement_health_summary", "platform_impact"):
        plan = plan_text(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_filters_and_columns_are_pushed_to_the_scan(spark, data_dir):
    plan = plan_text(jobs.negative_revenue(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(revenue_generated), LessThan(revenue_generated,0.00)]" in plan
    plan = plan_text(jobs.total_campaign_reach(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<impressions:bigint>" in plan


def test_year_to_date_window_runs_over_daily_totals_only(spark, data_dir):
    plan = plan_text(jobs.cumulative_ytd(spark, str(data_dir / "sf0.001")), mode="simple")
    window_inputs = plan.split("Window [")[1]
    assert "HashAggregate" in window_inputs


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    folder = str(data_dir / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, jobs.rfm_campaign_segments(spark, folder).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_views_share_row_counts_and_curves_end_at_totals(spark, data_dir):
    folder = str(data_dir / "odd")
    counts = {jobs.vw_executive_analytics(spark, folder).count(), jobs.vw_brand_influencer_value(spark, folder).count(),
              jobs.vw_audience_traffic_quality(spark, folder).count(), jobs.vw_growth_strategy(spark, folder).count()}
    assert len(counts) == 1
    curve = jobs.engagement_buildup_curve(spark, folder)
    last = curve.groupBy("campaign_id").agg(F.max_by("cumulative_engagement", "day_date").alias("last"))
    audience = jobs.vw_audience_traffic_quality(spark, folder).filter("date IS NOT NULL")
    dated = audience.selectExpr("sum(likes + comments + shares)").first()[0]
    assert last.agg(F.sum("last")).first()[0] == dated


def _grouped_before_shuffle(df):
    return "Aggregate" in plan_text(df, mode="simple").split("Exchange")[-1]


def test_copies_are_counted_after_the_shuffle_only(spark):
    table = spark.range(5).selectExpr("id", "CAST(id AS string) AS text")
    counted = quality.duplicate_row_counts({"table": table.union(table.limit(2))})
    assert counted.first().duplicate_rows == 2
    assert not _grouped_before_shuffle(quality.duplicate_row_counts({"table": table}))


def test_copies_are_removed_after_the_shuffle_only(spark):
    table = spark.range(5).selectExpr("id", "CAST(NULL AS string) AS text")
    assert cleaning.drop_copies(table.union(table)).count() == 5
    assert not _grouped_before_shuffle(cleaning.clean_payments(spark.createDataFrame([], RAW_SCHEMAS["payments"])))


def test_views_need_no_written_clean_table(spark, data_dir):
    direct, written = (Warehouse(spark, folder=str(data_dir / "odd")) for _ in range(2))
    written.clean("campaign_performance")
    for view in ("executive_view", "campaign_view"):
        rows, expected = getattr(direct, view)(), getattr(written, view)()
        assert rows.count() > 0
        assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
    assert "campaign_performance" not in direct._clean


def test_buildup_curve_holds_sums_between_dates_without_a_join(spark):
    rows = [("a", "2024-01-30", 1), ("a", "2024-02-02", 2), ("a", "2024-02-02", 3), ("a", None, 9), ("b", None, 4), (None, "2024-01-01", 5)]
    view = spark.createDataFrame(rows, "campaign_id string, date string, likes long").selectExpr(
        "campaign_id", "CAST(date AS date) AS date", "likes", "0L AS comments", "0L AS shares"
    )
    curve = audience.engagement_buildup_curve(view)
    assert [(c, d and str(d), n) for c, d, n in curve.collect()] == [
        (None, "2024-01-01", 0), ("a", "2024-01-30", 1), ("a", "2024-01-31", 1), ("a", "2024-02-01", 1), ("a", "2024-02-02", 6), ("b", None, 0),
    ]
    assert "Join" not in plan_text(curve)


def test_hot_campaign_partition_is_split_in_the_budget_join(spark, data_dir, tmp_path):
    from creatorlens.sources import read_raw_parquet

    folder = str(data_dir / "odd")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        raw_campaigns = read_raw_parquet(spark, folder, "campaigns")
        cleaning.campaign_budget_bounds(raw_campaigns).write.parquet(str(tmp_path / "bounds"))
        bounds = spark.read.parquet(str(tmp_path / "bounds"))
        df = cleaning.clean_performance(read_raw_parquet(spark, folder, "campaign_performance"), raw_campaigns, bounds)
        df.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(df, mode="simple")
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_maturity_curve_ends_at_in_range_revenue(spark, data_dir):
    folder = str(data_dir / "odd")
    campaigns = jobs.warehouse(spark, folder).clean("campaigns")
    performance = jobs.warehouse(spark, folder).clean("campaign_performance")
    curve = jobs.campaign_maturity_curve(spark, folder)
    last = curve.groupBy("campaign_id").agg(F.max_by("cumulative_revenue", "day_date").alias("last"))
    end = F.when(F.col("c.campaign_end_date") > F.col("c.campaign_start_date"), F.col("c.campaign_end_date")).otherwise(
        F.col("c.campaign_start_date")
    )
    in_range = (
        campaigns.alias("c")
        .join(
            performance.alias("p"),
            (F.col("c.campaign_id") == F.col("p.campaign_id"))
            & (F.col("p.date") >= F.col("c.campaign_start_date"))
            & (F.col("p.date") <= end),
            "left",
        )
        .groupBy(F.col("c.campaign_id").alias("campaign_id"))
        .agg(F.coalesce(F.sum("p.revenue_generated"), F.lit(0)).cast("double").alias("expected"))
    )
    mismatches = last.join(in_range, "campaign_id").filter(F.abs(F.col("last") - F.col("expected")) > 1e-6)
    assert mismatches.count() == 0


def test_influencer_curve_ends_at_in_span_revenue(spark, data_dir):
    folder = str(data_dir / "odd")
    campaigns = jobs.warehouse(spark, folder).clean("campaigns")
    performance = jobs.warehouse(spark, folder).clean("campaign_performance")
    curve = jobs.influencer_revenue_curve(spark, folder)
    last = curve.groupBy("influencer_id").agg(F.max_by("cumulative_revenue", "day_date").alias("last"))
    spans = campaigns.groupBy("influencer_id", "campaign_id").agg(
        F.min("campaign_start_date").alias("s"), F.max("campaign_end_date").alias("e")
    )
    end = F.when(F.col("e") > F.col("s"), F.col("e")).otherwise(F.col("s"))
    in_span = (
        spans.join(
            performance.select("campaign_id", "date", "revenue_generated"),
            (spans["campaign_id"] == performance["campaign_id"]) & (F.col("date") >= F.col("s")) & (F.col("date") <= end),
            "left",
        )
        .groupBy("influencer_id")
        .agg(F.coalesce(F.sum("revenue_generated"), F.lit(0)).cast("double").alias("expected"))
    )
    joined = last.join(in_span, last["influencer_id"].eqNullSafe(in_span["influencer_id"]))
    assert joined.count() == last.count()
    assert joined.filter(F.abs(F.col("last") - F.col("expected")) > 1e-6).count() == 0


def _key(value, nulls_first=True, descending=False):
    if value is None:
        return (0 if nulls_first else 1, 0)
    return (1 if nulls_first else 0, -value if descending else value)


@pytest.mark.parametrize(
    "name,column,nulls_first,descending",
    [
        ("daily_revenue_trend", "date", True, False),
        ("revenue_period_growth", "date", True, False),
        ("engagement_trend", "date", True, False),
        ("revenue_vs_spend", "month", True, False),
        ("optimization_scores", "optimization_score", False, True),
        ("influencer_revenue_per_engagement", "revenue_per_engagement", False, True),
        ("influencer_engagement_per_follower", "engagement_per_follower", False, True),
        ("cost_vs_conversion_quality", "cost_per_conversion", True, False),
        ("engagement_vs_reach", "total_reach", False, True),
        ("top_campaigns", "total_revenue", False, True),
        ("brand_leadership", "brand_leadership_score", False, True),
    ],
)
def test_ordered_reports_come_back_in_order(spark, data_dir, name, column, nulls_first, descending):
    rows = [r[column] for r in getattr(jobs, name)(spark, str(data_dir / "odd")).collect()]
    if rows and not isinstance(next((v for v in rows if v is not None), 0), (int, float)):
        present = [v for v in rows if v is not None]
        assert present == sorted(present, reverse=descending)
        assert rows[: len(rows) - len(present)] == [None] * (len(rows) - len(present)) or not nulls_first
        return
    keys = [_key(v, nulls_first, descending) for v in rows]
    assert keys == sorted(keys)


def test_curves_are_ordered_by_entity_then_day(spark, data_dir):
    rows = [(r[0], r[1]) for r in jobs.campaign_maturity_curve(spark, str(data_dir / "odd")).collect()]
    keys = [(a is not None, a or "", d is not None, d.toordinal() if d else 0) for a, d in rows]
    assert keys == sorted(keys)
