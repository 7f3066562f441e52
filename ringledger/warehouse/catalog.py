"""Expose the warehouse as a catalog database for dashboards and other SQL clients.

Each table is exposed as a read-only view with the same name and columns. The view is backed by
the external table ``_<name>``, which points at the folders listed in the latest manifest.
"""

from __future__ import annotations

import threading
from importlib import resources

from pyspark.sql import SparkSession

from ringledger.schemas import SETTINGS_TABLES, STORED_TABLES, Table
from ringledger.warehouse.manifest import (
    PARTITION_COLUMN,
    UNDATED,
    WHOLE,
    History,
    Manifest,
)

VIEWS = ("v_logical_calls", "v_kpi_daily", "v_kpi9_dow_avg", "v_kpi10_hourly_duration")

# Manifest marker that stores the name of the warehouse's catalog database.
DATABASE_MARKER = "database"

# Table property that stores the manifest version a catalog table was last synced to.
_VERSION_PROPERTY = "ringledger.version"

_SYNC_LOCK = threading.Lock()


def sync(spark: SparkSession, history: History) -> None:
    """Create any missing catalog objects and sync the database to the latest version."""
    with _SYNC_LOCK:
        newest = history.load()
        if name := newest.marks.get(DATABASE_MARKER):
            _sync_database(spark, history, newest, "`" + name.replace("`", "``") + "`")


def _sync_database(
    spark: SparkSession, history: History, newest: Manifest, database: str
) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(history.root.path)}"
    )
    for table in (*STORED_TABLES, *SETTINGS_TABLES):
        _sync_table(spark, history, newest, table, f"{database}._{table.name}")
        select_sql = f"SELECT {', '.join(table.columns)} FROM {database}._{table.name}"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{table.name} AS {select_sql}")
    for view in VIEWS:
        if not spark.catalog.tableExists(f"{database}.{view}"):
            query = (resources.files(__package__) / "views" / f"{view}.sql").read_text()
            spark.sql(
                f"CREATE VIEW {database}.{view} AS\n{query.format(database=database)}"
            )


def _sync_table(
    spark: SparkSession, history: History, newest: Manifest, table: Table, name: str
) -> None:
    def format_location(folder: str) -> str:
        return "LOCATION " + _quote_literal(f"{history.root.path}/{folder}")

    partition_clause = (
        f"PARTITIONED BY ({PARTITION_COLUMN} date)" if table.dated_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partition_clause} "
        f"{format_location(table.name)} TBLPROPERTIES ('{_VERSION_PROPERTY}' = '0')"
    )
    synced_version = (
        spark.sql(f"SHOW TBLPROPERTIES {name} ('{_VERSION_PROPERTY}')").first().value
    )
    old_partitions = history.load(int(synced_version)).parts.get(table.name, {})
    new_partitions = newest.parts.get(table.name, {})
    if old_partitions == new_partitions:
        return
    if table.dated_by:
        changed_paths = {
            day: paths[0]
            for day, paths in new_partitions.items()
            if paths and paths != old_partitions.get(day)
        }
        dropped_days = [
            day
            for day, paths in old_partitions.items()
            if paths and not new_partitions.get(day)
        ]
        if changed_paths:
            add_clauses = " ".join(
                f"{_format_partition_spec(day)} {format_location(path)}"
                for day, path in changed_paths.items()
            )
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {add_clauses}")
        for day in changed_paths.keys() & old_partitions.keys():
            spark.sql(
                f"ALTER TABLE {name} {_format_partition_spec(day)} SET {format_location(changed_paths[day])}"
            )
        if dropped_days:
            spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_format_partition_spec, dropped_days))}"
            )
    else:
        spark.sql(f"ALTER TABLE {name} SET {format_location(new_partitions[WHOLE][0])}")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{newest.version}')"
    )


def _format_partition_spec(day: str) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {'NULL' if day == UNDATED else _quote_literal(day)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
