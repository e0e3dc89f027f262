"""Merging re-sent records into a stored table."""

import pytest

from creatorlens.operators.versions import VersionedTable, latest_per_key
from creatorlens.plans import jobs

SCHEMA = "id string, at int, value string"


def test_updates_rewrite_only_buckets_that_change(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    table = VersionedTable(spark, str(tmp_path / "t"), frame([]).schema, "id", "at", buckets=8)
    assert table.read().count() == 0 and table.merge(frame([])) == []
    first = [(f"k{i}", 5, "old") for i in range(40)]
    assert table.merge(frame(first)) == list(range(8))
    before = table.read()
    assert table.merge(frame(first)) == [] and table.merge(frame([("k1", 4, "older"), ("k2", 5, "tie")])) == []
    assert len(table.merge(frame([("k1", 6, "new"), ("k1", 7, "newer"), ("k2", 1, "older")]))) == 1
    again = VersionedTable(spark, str(tmp_path / "t"), frame([]).schema, "id", "at", buckets=8)
    assert {r.id: r.value for r in again.read().collect()} == {f"k{i}": "newer" if i == 1 else "old" for i in range(40)}
    assert before.where("value <> 'old'").count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_the_performance_table_is_carried_on(spark, data_dir, tmp_path, folder):
    spark.conf.set(jobs.PERFORMANCE_TABLE, str(tmp_path / "performance"))
    try:
        first = sorted(map(str, jobs.performance_latest_version(spark, str(data_dir / folder)).collect()))
        assert sorted(map(str, jobs.performance_latest_version(spark, str(data_dir / folder)).collect())) == first
    finally:
        spark.conf.unset(jobs.PERFORMANCE_TABLE)
    fresh = jobs.performance_latest_version(spark, str(data_dir / folder))
    assert sorted(map(str, fresh.collect())) == first
    assert fresh.count() == latest_per_key(fresh, "performance_id", "ingested_at").count()
