"""The revenue forecast on hand-computed rows and against the plain mean."""

import datetime as dt
from decimal import Decimal

from creatorlens.plans import jobs
from creatorlens.plans.forecast import brand_revenue_forecast


def _forecast(spark, rows):
    table = spark.createDataFrame([(b, d, Decimal(v)) for b, d, v in rows], "brand_id string, date date, revenue_generated decimal(12,2)")
    return {(r.brand_id, r.month): (r.actual_revenue, r.forecast_revenue) for r in brand_revenue_forecast(table).collect()}


def test_months_without_records_count_as_zero(spark):
    rows = [("x", dt.date(2023, 11, 5), 30), ("x", dt.date(2024, 1, 5), 60), ("y", dt.date(2024, 1, 31), 8), ("y", None, 99)]
    assert _forecast(spark, rows) == {
        ("x", "2023-12"): (0.0, 30.0), ("x", "2024-01"): (60.0, 15.0), ("x", "2024-02"): (None, 30.0), ("x", "2024-03"): (None, 30.0),
        ("x", "2024-04"): (None, 30.0), ("y", "2024-02"): (None, 8.0), ("y", "2024-03"): (None, 8.0), ("y", "2024-04"): (None, 8.0),
    }


def test_later_revenue_changes_no_forecast(spark):
    rows = [("x", dt.date(2022 + i // 12, i % 12 + 1, 1), i * i) for i in range(30)]
    plain, changed = _forecast(spark, rows), _forecast(spark, [*rows[:27], *[(b, d, 5000) for b, d, _ in rows[27:]]])
    for month in ("2024-01", "2024-02", "2024-03", "2024-04"):
        assert plain["x", month][1] == changed["x", month][1]


def test_errors_stay_near_those_of_the_plain_mean(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = [r for r in jobs.brand_revenue_forecast(spark, folder).collect() if r.actual_revenue is not None]
    months = {}
    for r in jobs.executive_view(spark, folder).where("date is not null").groupBy("brand_id", "date").agg({"revenue_generated": "sum"}).collect():
        brand = months.setdefault(r[0], {})
        brand[12 * r[1].year + r[1].month - 1] = brand.get(12 * r[1].year + r[1].month - 1, 0.0) + float(r[2])
    ours = plain = 0.0
    for r in found:
        at = 12 * int(r.month[:4]) + int(r.month[5:]) - 1
        first = min(months[r.brand_id])
        mean = sum(v for m, v in months[r.brand_id].items() if m < at) / (at - first)
        ours += (r.forecast_revenue - r.actual_revenue) ** 2
        plain += (mean - r.actual_revenue) ** 2
    assert found and ours <= 1.25**2 * plain
    print("error against the plain mean:", (ours / plain) ** 0.5)
