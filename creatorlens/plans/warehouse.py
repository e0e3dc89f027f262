"""The five tables of one data set, raw and cleaned.

Reports read the cleaned tables many times. Rather than re-running the
cleaning plan (with its de-duplication shuffles) inside every report, a
``Warehouse`` writes each cleaned table once to the shared storage folder and
hands out readers of that copy. This also cuts the lineage: a lost executor
re-reads the written table instead of recomputing the cleaning.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import cleaning
from creatorlens.plans import views
from creatorlens.schemas import RAW_TABLES
from creatorlens.session import application_id, scratch_path
from creatorlens.sources import folder_version, read_raw, read_raw_csv, write_parquet

_OPEN: dict[tuple[str, str], tuple[tuple, Warehouse]] = {}
_OPEN_LOCK = threading.Lock()


class Warehouse:
    """Raw tables of one data set and lazily materialised clean copies of them."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame] | None = None,
        materialize: bool = True,
        folder: str | None = None,
    ):
        self.spark = spark
        self._raw = dict(raw or {})
        self._folder = folder
        self._materialize = materialize
        self._clean: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """The warehouse over ``<folder>/<table>.parquet``, shared within one Spark application.

        Raw tables are opened on first use, so a job only needs the tables it reads.
        When a raw file has changed since the last call, the clean copies and
        views start anew.
        """
        version = folder_version(spark, folder)
        key = (application_id(spark), folder.rstrip("/"))
        with _OPEN_LOCK:
            if key not in _OPEN or _OPEN[key][0] != version:
                _OPEN[key] = version, cls(spark, folder=folder.rstrip("/"))
            return _OPEN[key][1]

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Warehouse:
        """The warehouse over headed CSV exports, ``<folder>/<table>.csv`` each; columns are matched by name."""
        return cls(spark, {table: read_raw_csv(spark, f"{folder.rstrip('/')}/{table}.csv", table) for table in RAW_TABLES})

    def raw(self, table: str) -> DataFrame:
        with self._lock:
            if table not in self._raw:
                if self._folder is None or table not in RAW_TABLES:
                    raise KeyError(table)
                self._raw[table] = read_raw(self.spark, self._folder, table)
            return self._raw[table]

    def cleaning_plan(self, table: str) -> DataFrame:
        """The lazy cleaning plan of one table, straight from the raw input."""
        if table == "brands":
            return cleaning.clean_brands(self.raw("brands"))
        if table == "influencers":
            return cleaning.clean_influencers(self.raw("influencers"))
        if table == "campaigns":
            parsed = cleaning.parse_campaigns(self.raw("campaigns"))
            counts = self._materialised("brand-campaigns", lambda: cleaning.brand_campaign_counts(parsed))
            return cleaning.clean_campaigns(self.raw("campaigns"), counts=counts)
        if table == "campaign_performance":
            return cleaning.clean_performance(
                self.raw("campaign_performance"), self.raw("campaigns"), bounds=self.budget_bounds()
            )
        if table == "payments":
            return cleaning.clean_payments(self.raw("payments"))
        raise KeyError(table)

    def clean(self, table: str) -> DataFrame:
        """The cleaned table, written once to shared storage and read back."""
        with self._lock:
            if table not in self._clean:
                plan = self.cleaning_plan(table)
                if self._materialize:
                    path = write_parquet(plan, scratch_path(self.spark, f"clean-{table}"))
                    plan = self.spark.read.parquet(path)
                self._clean[table] = plan
            return self._clean[table]

    def clean_tables(self) -> dict[str, DataFrame]:
        return {name: self.clean(name) for name in RAW_TABLES}

    def _materialised(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if label not in self._tables:
                plan = build()
                if self._materialize:
                    plan = self.spark.read.parquet(write_parquet(plan, scratch_path(self.spark, label)))
                self._tables[label] = plan
            return self._tables[label]

    def budget_bounds(self) -> DataFrame:
        """Per campaign, the smallest and largest recorded budget and whether one is missing, written once.

        Read back from storage, this lookup enters the performance join
        through a plain shuffle, so adaptive execution can split the
        partition of a campaign that holds a large share of all records; it
        is also the static side of the streaming jobs.
        """
        return self._materialised("budget-bounds", lambda: cleaning.campaign_budget_bounds(self.raw("campaigns")))

    def _records(self) -> tuple[DataFrame, views.Attach]:
        """Performance records for a view, and the join that attaches their campaigns.

        A written clean table is read. Without one, the parsed records are
        flagged in the same join that attaches their campaigns, so that they
        are shuffled once for both and the view is their only written copy.
        """
        if "campaign_performance" in self._clean or not self._materialize:
            return self.clean("campaign_performance"), views.attach_campaigns
        return cleaning.distinct_performance(self.raw("campaign_performance")), self._flag_and_attach

    def _flag_and_attach(self, parsed: DataFrame, campaigns: DataFrame) -> DataFrame:
        # Written first, so that the partition of a campaign with many records can be split.
        known = self.budget_bounds().join(campaigns, "campaign_id")
        known = self.spark.read.parquet(write_parquet(known, scratch_path(self.spark, "view-campaigns")))
        return cleaning.flag_performance(parsed, known, "inner", [c for c in campaigns.columns if c != "campaign_id"])

    def executive_view(self) -> DataFrame:
        """The executive analytics view (star join of the clean tables), written once and read back.

        About seventy reports read this view; writing it once replaces one
        star join per report with a columnar scan of the needed columns.
        """

        def build() -> DataFrame:
            records, attach = self._records()
            return views.executive_analytics(records, self.clean("campaigns"), self.clean("brands"), self.clean("influencers"), attach)

        return self._materialised("vw-executive", build)

    def campaign_view(self) -> DataFrame:
        """The campaign effectiveness view, written once and read back."""

        def build() -> DataFrame:
            records, attach = self._records()
            return views.campaign_effectiveness(records, self.clean("campaigns"), attach)

        return self._materialised("vw-campaign", build)
