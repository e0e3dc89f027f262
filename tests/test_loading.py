"""The load into the declared schema on hand-computed rows, made up for the test."""

import datetime as dt

import pytest

from creatorlens.operators.quality import constraint_audit
from creatorlens.plans import loading
from creatorlens.plans.loading import accepted_rows, load_tables, quarantine_report
from creatorlens.schemas import CLEAN_SCHEMAS, RAW_TABLES
from creatorlens.session import scratch_path
from plans_util import plan_text


def _table(spark, name, rows):
    schema = CLEAN_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


@pytest.fixture(scope="module")
def loaded(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = {
        "brands": [{"brand_id": "B1"}, {"brand_id": "B2", "brand_name": "x" * 101}, {"brand_id": None}],
        "influencers": [{"influencer_id": "I1"}, {"influencer_id": "I2", "city": "a"}, {"influencer_id": "I2", "city": "b"}],
        "campaigns": [
            {"campaign_id": "C1", "brand_id": "B1", "influencer_id": "I1"}, {"campaign_id": "C2", "brand_id": "B2", "influencer_id": "I2"},
            {"campaign_id": "C3"},
        ],
        "campaign_performance": [
            {"performance_id": "P1", "campaign_id": "C1", "ingested_at": at(1)}, {"performance_id": "P1", "campaign_id": "C1", "ingested_at": at(2)},
            {"performance_id": "P2", "campaign_id": "C1", "ingested_at": at(3), "clicks": 1}, {"performance_id": "P2", "campaign_id": "C1", "ingested_at": at(3)},
            {"performance_id": "P3", "campaign_id": "C2", "ingested_at": at(1)}, {"performance_id": None, "campaign_id": None},
        ],
        "payments": [],
    }
    tables = {name: _table(spark, name, rows[name]) for name in RAW_TABLES}
    return tables, load_tables(tables, scratch_path(spark, "declared-test"))


def test_a_rejected_brand_takes_its_campaigns_and_their_records_with_it(loaded):
    assert {tuple(r) for r in quarantine_report(loaded[1]).collect()} == {
        ("brands", "B2", "length_brand_name", 1), ("brands", None, "primary_key", 1), ("influencers", "I2", "primary_key", 2),
        ("campaigns", "C2", "foreign_key_brand_id", 1), ("campaigns", "C2", "foreign_key_influencer_id", 1),
        ("campaign_performance", "P1", "primary_key", 1), ("campaign_performance", "P2", "primary_key", 2),
        ("campaign_performance", "P3", "foreign_key_campaign_id", 1), ("campaign_performance", None, "primary_key", 1),
    }


def test_every_row_is_accepted_or_kept_whole_in_quarantine(loaded):
    tables, written = loaded
    for name, df in tables.items():
        assert sorted(map(str, written[name].drop("broken", "accepted").collect())) == sorted(map(str, df.collect()))
    [kept] = accepted_rows(written["campaign_performance"]).collect()
    assert (kept.performance_id, kept.ingested_at.day) == ("P1", 2)


def test_accepted_tables_keep_every_constraint(loaded):
    accepted = {name: accepted_rows(df) for name, df in loaded[1].items()}
    assert [r for r in constraint_audit(accepted).collect() if r.violations] == []


def test_repeated_keys_are_found_in_one_shuffle(spark):
    records = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "id string, at long").selectExpr("id", "timestamp_seconds(at) AS at")
    shared = loading._shared_keys(records, "id", "at")
    assert [(r._key, r._kept.timestamp()) for r in shared.collect()] == [("a", 2)]
    assert plan_text(loading._shared_keys(records, "id", "at"), mode="simple").count("Exchange") == 1
