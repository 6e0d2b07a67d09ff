"""Stateful streaming jobs that track every site, bootstrapped from the stock snapshot.

State lives in a Parquet table with one row per site rather than in Spark's state store. It can be
loaded from the stock in one batch job, and a site's updates are pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from sitebook.layout import ACTIVE, CLOSED, UPDATED_AT, STATE
from sitebook.maintenance.records import VERSION_COLUMNS, to_stock_records
from sitebook.operators.joins import skew_aware_join, prefilter_sorted_by_keys
from sitebook.operators.sequences import max_before, with_running_aggregates
from sitebook.plans.sites import site_field
from sitebook.sinks.tables import AppendLog, KeyedTable, VersionedTable
from sitebook.storage import Folder, materialize
from sitebook.streaming.base import StreamingJob


class DepartmentCounts(StreamingJob):
    """Maintains the number of sites, active sites and updated sites per department.

    Each batch applies the delta between each site's old and new record, so the stock is counted
    only once. Late and duplicate updates never replace the stored record.
    """

    def __init__(self, folder: Folder, establishments: DataFrame):
        super().__init__(folder)
        self.establishments = establishments
        self.records = KeyedTable(folder / "records", "siret")
        self.counts = VersionedTable(folder / "counts")

    def prepare(self) -> None:
        if not self.counts.exists():
            stock = self.plan(to_stock_records(self.establishments))
            self.records.rewrite(_get_latest_records(stock), version=0)
            self.counts.rewrite(
                _sum_count_deltas(
                    _compute_count_deltas(self.records.read(), "record", +1)
                ),
                version=0,
            )

    def plan(self, updates: DataFrame) -> DataFrame:
        record = struct(
            *VERSION_COLUMNS, site_field("department"), site_field("is_active")
        )
        return updates.select(site_field("siret"), record.alias("record"))

    def store(self, batch: DataFrame, version: int) -> None:
        stored_records = _read_previous_records(self.records, batch, version)
        latest = _get_latest_records(batch).join(stored_records, "siret", "left")
        changes = materialize(latest.filter(_supersedes(col("known"))))
        self.records.replace(changes, version)
        deltas = _compute_count_deltas(changes, "record", +1).union(
            _compute_count_deltas(changes, "known", -1)
        )
        self.counts.rewrite(
            _sum_count_deltas(self.counts.read(before=version).union(deltas)), version
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class ClosureAlerts(StreamingJob):
    """Appends an alert whenever a site closes or reopens. Batches must come in arrival order.

    An update is stale, and ignored, if a record with a later event time arrived before it. The
    last non-stale record is therefore the greatest so far by event time and arrival order, so a
    running maximum avoids iterating over each site's updates.
    """

    def __init__(self, folder: Folder, establishments: DataFrame):
        super().__init__(folder)
        self.establishments = establishments
        self.records = KeyedTable(folder / "records", "siret")
        self.alerts = AppendLog(folder / "alerts")

    def prepare(self) -> None:
        if not self.records.exists():
            null_timestamp = lit(None).cast("timestamp_ntz")
            stock = to_stock_records(self.establishments).withColumn(
                "received_at", null_timestamp
            )
            self.records.rewrite(_get_latest_records(self.plan(stock)), version=0)

    def plan(self, updates: DataFrame) -> DataFrame:
        record = struct(UPDATED_AT, "received_at", "update_id", site_field("state"))
        valid_updates = updates.filter(col(STATE).isin(ACTIVE, CLOSED))
        return valid_updates.select(site_field("siret"), record.alias("record"))

    def store(self, batch: DataFrame, version: int) -> None:
        record = col("record")
        stored_records = _read_previous_records(self.records, batch, version)
        with_running_max = with_running_aggregates(
            batch.distinct(),
            "siret",
            order=["record.received_at", "record.update_id"],
            keys=batch,
            earlier=max_before(record),
        )
        previous = greatest("known", "earlier")
        alerts = (
            skew_aware_join(
                with_running_max,
                stored_records,
                "siret",
                spread_by=["record"],
                left_keys=batch,
            )
            .filter((record > previous) & (record.state != previous.state))
            .select(
                record.update_id.alias("update_id"),
                "siret",
                when(record.state == CLOSED, "closed")
                .otherwise("reopened")
                .alias("alert_type"),
                record[UPDATED_AT].alias("event_time"),
            )
        )
        self.alerts.append(alerts, version)
        latest = _get_latest_records(batch).join(stored_records, "siret", "left")
        self.records.replace(latest.filter(_supersedes(col("known"))), version)

    def read(self) -> DataFrame:
        return self.alerts.read()


def _get_latest_records(records: DataFrame, output_col: str = "record") -> DataFrame:
    return records.groupBy("siret").agg(F.max("record").alias(output_col))


def _read_previous_records(
    table: KeyedTable, batch: DataFrame, version: int
) -> DataFrame:
    """Return the latest record before ``version`` as ``known``, for at least the batch's sirets."""
    stored = table.read_with_replaced(before=version)
    return _get_latest_records(
        prefilter_sorted_by_keys(stored, batch, "siret"), "known"
    )


def _supersedes(other: Column) -> Column:
    return other.isNull() | (col("record") > other)


def _compute_count_deltas(records: DataFrame, record_col: str, sign: int) -> DataFrame:
    """Return each record's signed contribution to its department's counts."""
    record = col(record_col)
    return records.filter(record.isNotNull()).select(
        record.department.alias("department"),
        lit(sign).alias("site_count"),
        (sign * record.is_active.cast("int")).alias("active_count"),
        (sign * record.update_id.isNotNull().cast("int")).alias("updated_count"),
    )


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("department").sum().toDF(*deltas.columns)
    return totals.filter(col("site_count") > 0)
