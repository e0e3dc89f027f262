"""The median engagement rate on hand-computed rows."""

import pytest

from creatorlens.operators.cleaning import clean_influencers
from creatorlens.plans.corrections import approx_engagement_median
from creatorlens.schemas import RAW_SCHEMAS


def influencers(spark, rates):
    return spark.createDataFrame([(f"I{i}", None, None, None, None, None, r) for i, r in enumerate(rates)], RAW_SCHEMAS["influencers"])


@pytest.mark.parametrize("rates, lower", [(["1", "2", "3000000000", "4000000000", "5000000000"], 3e9), (["4", "high", "1", None, "2", "3"], 2.0), (["x"], None)])
def test_no_rate_is_left_out(spark, rates, lower):
    assert approx_engagement_median(influencers(spark, rates)).first()[0] == lower


def test_flags_compare_unrounded_rates(spark):
    rows = clean_influencers(influencers(spark, ["4.1234561", "4.1234564", "9"])).collect()
    assert {r.influencer_id: r.high_engagement_flag for r in rows} == {"I0": "Low", "I1": "High", "I2": "High"}


def test_missing_rates_take_the_midpoint_and_huge_ones_do_no_harm(spark):
    rows = clean_influencers(influencers(spark, ["1", "2", "3", "3" + "0" * 25, None])).collect()
    assert {r.influencer_id: r.engagement_rate and float(r.engagement_rate) for r in rows if r.influencer_id in ("I1", "I4")} == {"I1": 2.0, "I4": 2.5}
