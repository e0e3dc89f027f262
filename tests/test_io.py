"""Round trips through the CSV export and the database reader."""

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq

from creatorlens.operators import cleaning
from creatorlens.sources import export_csv, read_jdbc_table, read_raw_csv, read_raw_parquet, write_parquet


def test_raw_csv_reads_every_value_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up export with a quoted comma and a missing marker.
    with open(f"{folder}/payments.csv", "w") as f:
        f.write('payment_id,campaign_id,payment_date,payment_mode,payment_status,amount_paid\n')
        f.write('Y1,C1,2024-01-05,UPI,partly PAID,"1,250.00"\n')
        f.write('Y2,C1,,NA,paid,12.0\n')
    raw = read_raw_csv(spark, f"{folder}/payments.csv", "payments")
    clean = {r.payment_id: (r.payment_date, r.payment_mode, r.payment_status, r.amount_paid)
             for r in cleaning.clean_payments(raw).collect()}
    assert clean == {"Y1": (dt.date(2024, 1, 5), "UPI", "Partly paid", Decimal("0.00")),
                     "Y2": (None, None, "Paid", Decimal("12.00"))}


def test_clean_csv_export_reads_back_equal(spark, data_dir):
    clean = cleaning.clean_campaigns(read_raw_parquet(spark, str(data_dir / "odd"), "campaigns"))
    path = export_csv(clean, tempfile.mkdtemp(prefix="export-test-") + "/campaigns_cleaned")
    back = spark.read.csv(path, header=True, schema=clean.schema, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_database_table_reads_in_parallel_ranges(spark):
    url = f"jdbc:derby:memory:perf{dt.datetime.now().microsecond};create=true"
    rows = [(i, f"P{i}", str(i * 10)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "k int, performance_id string, revenue_generated string")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df.write.jdbc(url, "PERF", properties=props)
    back = read_jdbc_table(spark, url, "PERF", props, partition_column="K", lower_bound=1, upper_bound=40, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r[1] for r in back.collect()) == sorted(r[1] for r in rows)


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from creatorlens.__main__ import job_names, main

    assert "top_campaigns" in job_names() and "dashboard_refresh" in job_names()
    assert main(["run", "top_campaigns", "--input", str(data_dir / "sf0.001"), "--output", str(tmp_path / "top")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_text_survives_a_csv_round_trip(spark, tmp_path):
    from creatorlens.plans.warehouse import Warehouse
    from creatorlens.schemas import RAW_SCHEMAS

    names = ['say "hi", ok', "two\nlines", "cr\r\nlf", "back\\slash\\", '\\"', " outer ", "Ünïcode", '"', None]
    rows = [(f"BR_{i}", name, "Food", "Pune", None, "2024-01-02") for i, name in enumerate(names)]
    for table, schema in RAW_SCHEMAS.items():
        raw = spark.createDataFrame(rows if table == "brands" else [], schema)
        export_csv(raw.select(*reversed(raw.columns)), f"{tmp_path}/{table}.csv")
    exports = Warehouse.from_csv(spark, str(tmp_path))
    assert {r.brand_id: r.brand_name for r in exports.clean("brands").collect()} == {row[0]: row[1] for row in rows}
    assert exports.executive_view().count() == 0
    import csv
    import glob

    read = [row for path in glob.glob(f"{tmp_path}/brands.csv/*.csv") for row in csv.DictReader(open(path, newline="", encoding="utf-8"))]
    assert {row["brand_name"] for row in read} == {name or "" for name in names}


def test_exports_keep_to_the_given_rows_per_file(spark, tmp_path):
    export_csv(spark.range(10).coalesce(1), str(tmp_path / "out"), rows_per_file=4)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 10


def test_written_tables_are_stored_with_zstd(spark, tmp_path):
    path = write_parquet(spark.range(10), str(tmp_path / "table"))
    assert {pq.ParquetFile(file).metadata.row_group(0).column(0).compression for file in (tmp_path / "table").glob("*.parquet")} == {"ZSTD"}
    assert spark.read.parquet(path).count() == 10
