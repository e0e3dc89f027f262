"""Column expressions: exact rounding, text normalisation, parsing and rank quintiles."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creatorlens.functions import (
    blank_to_null,
    capitalize,
    exact_pct,
    exact_ratio,
    parse_count,
    parse_date,
    parse_money,
    parse_number,
    ratio_compare,
    title_case,
)
from creatorlens.operators.ranking import quintile_score
from plans_util import plan_text


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_exact_pct_rounds_ties_away_from_zero(spark):
    got = _one(spark, exact_pct("n", "d"), "n long, d long", [(23, 160), (-23, 160), (1, 0), (None, 5), (5, None), (23, -160)])
    assert got == [14.38, -14.38, None, None, None, -14.38]


def test_exact_ratio_on_money_and_digits(spark):
    rows = [(Decimal("150.00"), Decimal("100.00")), (Decimal("0.00"), Decimal("100.00")), (Decimal("1.00"), Decimal("3.00"))]
    got = _one(spark, exact_ratio("n", "d", 3, 2, 2), "n decimal(12,2), d decimal(12,2)", rows)
    assert got == [1.5, 0.0, 0.333]
    assert _one(spark, exact_ratio("n", "d", 4), "n long, d long", [(2, 3), (1, 8)]) == [0.6667, 0.125]


def test_exact_ratio_handles_large_sums(spark):
    big = Decimal("123456789012345678.25")
    got = _one(spark, exact_ratio("n", "d", 2, 2, 0), "n decimal(38,2), d long", [(big, 7)])
    assert got == [float(Decimal("17636684144620811.18"))]


def test_ratio_compare_is_exact_and_sign_aware(spark):
    rows = [(75, 100), (76, 100), (-75, -100), (-76, -100), (1, 0)]
    got = _one(spark, ratio_compare("n", "d", ">", "0.75"), "n long, d long", rows)
    assert got == [False, True, False, True, None]


def test_title_case_splits_on_any_non_letter(spark):
    rows = [("pimpri-CHINCHWAD",), (" nashik",), ("navi-MUMBAI",), ("zoë o'BRIEN",), ("",), (None,)]
    got = _one(spark, title_case("s"), "s string", rows)
    assert got == ["Pimpri-Chinchwad", " Nashik", "Navi-Mumbai", "Zoë O'Brien", "", None]


def test_capitalize_first_character_only(spark):
    got = _one(spark, capitalize("s"), "s string", [("partly PAID",), ("FinTech",), ("wellness ",), ("FAILED",)])
    assert got == ["Partly paid", "Fintech", "Wellness ", "Failed"]


def test_missing_markers_are_case_sensitive_whole_values(spark):
    rows = [("NA",), ("na",), ("",), (" ",), ("#N/A",), ("<NA>",), ("None",), ("none",)]
    got = _one(spark, blank_to_null("s"), "s string", rows)
    assert got == [None, "na", None, " ", None, None, None, "none"]


def test_number_grammar(spark):
    rows = [("12.0",), ("1.2e3",), ("+5",), (".5",), ("5.",), ("-3.25",), (" 7",), ("NaN",), ("1,250.00",), ("₹12",), ("-",), ("e5",)]
    got = _one(spark, parse_number("s"), "s string", rows)
    assert [None if v is None else float(v) for v in got] == [12.0, 1200.0, 5.0, 0.5, 5.0, -3.25, None, None, None, None, None, None]


def test_counts_and_money_default_to_zero(spark):
    rows = [("12.0",), ("unknown",), ("NaN",), (None,), ("-4",)]
    assert _one(spark, parse_count("s"), "s string", rows) == [12, 0, 0, 0, -4]
    money = _one(spark, parse_money("s"), "s string", [("61357.44",), ("1.2e3",), ("₹1,250.00",), ("-10.005",)])
    assert money == [Decimal("61357.44"), Decimal("1200.00"), Decimal("0.00"), Decimal("-10.01")]


def test_dates_must_name_real_days(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("2023-02-30",), ("31/12/2023",), ("2023-1-1",), (" 2023-01-01",), ("TBD",)]
    got = _one(spark, parse_date("s"), "s string", rows)
    assert [None if d is None else d.isoformat() for d in got] == ["2024-02-29", None, None, None, None, None, None]


@pytest.mark.parametrize(
    "n,expected",
    [(1, [1]), (2, [1, 5]), (3, [1, 3, 5]), (7, [1, 1, 2, 3, 4, 5, 5]), (8, [1, 1, 2, 3, 3, 4, 5, 5])],
)
def test_quintile_score_follows_quantile_edges(spark, n, expected):
    rows = [(r, n) for r in range(1, n + 1)]
    got = _one(spark, quintile_score("rank", "n"), "rank long, n long", rows)
    assert got == expected


def test_quintile_score_matches_interpolated_quantile_bins(spark):
    for n in range(2, 40):
        ranks = list(range(1, n + 1))
        edges = [1 + k * (n - 1) / 5 for k in range(6)]
        brute = [next(k for k in range(1, 6) if r <= edges[k] + 1e-12) for r in ranks]
        got = _one(spark, quintile_score("rank", "n"), "rank long, n long", [(r, n) for r in ranks])
        assert got == brute, n


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("navi-MUMBAI", "12.0")], "s string, n string")
    plan = plan_text(df.select(title_case("s"), parse_count("n"), exact_pct(F.lit(1), F.lit(3))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
