"""CSV input by header name, changed inputs, and numbers too large for their column.

All rows are made up for the test.
"""

from creatorlens.operators.quality import oversized_numbers
from creatorlens.plans import jobs
from creatorlens.schemas import RAW_SCHEMAS
from creatorlens.sources import INPUT_FORMAT, read_raw_csv

CAMPAIGNS = (
    "campaign_status,campaign_id,brand_id,influencer_id,campaign_type,campaign_start_date,campaign_end_date,campaign_budget\n"
    "Active,C1,B1,I1,Review,2024-02-01,,N/A\nDraft,C2,B1,I1,Review,2024-02-01,2024-02-09,500\n"
)


def test_csv_columns_match_by_name_and_typed_columns_take_markers(spark, tmp_path):
    (tmp_path / "campaigns.csv").write_text(CAMPAIGNS)
    (tmp_path / "influencers.csv").write_text("followers_count,influencer_id\n12000.0,I1\nNA,I2\n")
    rows = read_raw_csv(spark, str(tmp_path / "campaigns.csv"), "campaigns").orderBy("campaign_id").collect()
    assert [(r.campaign_id, r.brand_id, r.campaign_budget, r.campaign_status) for r in rows] == [
        ("C1", "B1", None, "Active"), ("C2", "B1", 500, "Draft")
    ]
    followers = read_raw_csv(spark, str(tmp_path / "influencers.csv"), "influencers").collect()
    assert {r.influencer_id: r.followers_count for r in followers} == {"I1": 12000, "I2": None}


def test_a_job_gives_the_same_from_csv_and_parquet_and_sees_changed_files(spark, tmp_path):
    (tmp_path / "campaigns.csv").write_text(CAMPAIGNS)
    read_raw_csv(spark, str(tmp_path / "campaigns.csv"), "campaigns").write.parquet(str(tmp_path / "campaigns.parquet"))
    expected = sorted(map(str, jobs.clean_campaigns(spark, str(tmp_path)).collect()))
    spark.conf.set(INPUT_FORMAT, "csv")
    try:
        assert sorted(map(str, jobs.clean_campaigns(spark, str(tmp_path)).collect())) == expected
        (tmp_path / "campaigns.csv").write_text(CAMPAIGNS + "Draft,C3,B2,I1,Review,2024-02-01,2024-02-09,700\n")
        assert jobs.clean_campaigns(spark, str(tmp_path)).count() == 3
    finally:
        spark.conf.unset(INPUT_FORMAT)


def test_numbers_too_large_for_their_column_are_reported(spark):
    raw = {
        "influencers": [("I1", None, None, None, 1, None, "999.99"), ("I2", None, None, None, 1, None, "1000")],
        "campaign_performance": [("P1", "C1", None, "1e30", "x", "", None, "5", "5", "12345678901.50", None)],
        "payments": [("Y1", None, None, None, None, "9999999999.99"), ("Y2", None, None, None, None, "1,250")],
    }
    found = oversized_numbers({name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in raw.items()})
    assert sorted(map(tuple, found.collect())) == [
        ("campaign_performance", "P1", "impressions", "1e30"),
        ("campaign_performance", "P1", "revenue_generated", "12345678901.50"),
        ("influencers", "I2", "engagement_rate", "1000"),
    ]
