"""Materialized daily summaries, refreshed incrementally by recomputing only changed dates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringledger.kpis.daily import centre_kpis
from ringledger.operators.days import Days
from ringledger.schemas import FACT_TABLES, SETTINGS_TABLES, DerivedTable, Table
from ringledger.sources.facts import Facts
from ringledger.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class DailySummary:
    """A table in which each date partition depends only on the same date in its ``inputs``."""

    table: Table
    compute: Callable[[Facts], DataFrame]
    inputs: tuple[Table, ...]

    def refresh(self, warehouse: Warehouse) -> Days | None:
        """Recompute the dates that any job has written since the last refresh, and return them.

        On the first run, or after a settings change, does a full refresh and returns None.
        """
        marker = f"{self.table.name} computed from"
        with warehouse.transaction(f"refresh {self.table.name}") as txn:
            last_version = txn.mark(marker)
            days = (
                None
                if last_version is None
                else self._touched(txn, warehouse.snapshot(last_version))
            )
            if days is None or days:
                txn.replace(self.table, self.compute(Facts(txn, days)), days)
                txn.set_mark(marker, txn.manifest.version)
        return days

    def _touched(self, snapshot: Snapshot, since: Snapshot) -> Days | None:
        changed_days = [snapshot.changed_days(table, since) for table in self.inputs]
        return None if None in changed_days else set().union(*changed_days) - {None}


# Daily KPIs per centre, precomputed so that dashboards don't scan the call table.
CENTRE_KPIS = DailySummary(
    DerivedTable(
        "centre_kpis",
        "centre_id bigint, call_date date, kpi1_total_incoming bigint, kpi2_dropped_cdr bigint, "
        "kpi2_dropped_queue bigint, kpi3_english bigint, kpi4_french bigint, kpi5_ai bigint, "
        "kpi6_pct_dropped double, kpi7_pct_english double, kpi7_pct_french double, "
        "kpi7_pct_ai double, kpi8_avg_min_english double, kpi8_avg_min_french double, "
        "kpi8_avg_min_ai double, queue_offered_total bigint, reconciliation_drift_pct double",
        dated_by="call_date",
    ),
    centre_kpis,
    inputs=(*FACT_TABLES, *SETTINGS_TABLES),
)
