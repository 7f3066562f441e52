"""Builders for small test tables. All names, numbers and responses are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ringledger.schemas import Table
from ringledger.warehouse import Warehouse
from tests.compare import ALL_TABLES

MAIN = "16135550100"
MAIN_SHORT = "6135550100"
UNTRACKED = "16135550199"
NOW = datetime(2024, 3, 1)

SETTINGS = {
    "tracked_numbers": [
        {"to_id": MAIN, "centre_id": 1},
        {"to_id": MAIN_SHORT, "centre_id": 1},
    ],
    "tracked_queues": [
        {"queue_id": queue_id, "queue_label": label, "centre_id": 1}
        for queue_id, label in {
            "en": "english",
            "fr": "french",
            "ai1": "ai",
            "ai2": "ai",
        }.items()
    ],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(text: str) -> date:
    """Parse ``MM-DD`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def at(text: str | None) -> datetime | None:
    """Parse ``MM-DD HH:MM:SS`` as a timestamp in 2024."""
    return text and datetime.fromisoformat(f"2024-{text}")


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no column {unknown_columns}"
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_df_from_tuples(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    table = Table("rows", ddl)
    return make_df(spark, table, [dict(zip(table.columns, row)) for row in rows])


def export_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to Parquet.

    Omitted tables are empty, except for the settings tables, which default to a single centre.
    """
    tables = SETTINGS | tables
    assert set(tables) <= {table.name for table in ALL_TABLES}
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table, tables.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_warehouse(
    spark: SparkSession, folder: Path, **tables: list[dict]
) -> Warehouse:
    """Create a warehouse with a fixed clock, seeded with the given rows."""
    source = Warehouse(
        spark, export_tables(folder / "export", **tables), clock=lambda: NOW
    )
    return source.branch(str(folder / "warehouse"))


def write_landing_file(folder: str, table: Table, rows: list[dict]) -> None:
    """Atomically write a Parquet file to the table's landing folder for a streaming job."""
    target = Path(folder) / table.name
    target.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), target / f".{name}")
    (target / f".{name}").rename(target / name)


def make_call(
    cdr_id: str, start: str | None, answer: str | None = None, duration=0, **overrides
) -> dict:
    times = {"start_time": at(start), "answer_time": at(answer)}
    return {"cdr_id": cdr_id, "to_id": MAIN, **times, "duration": duration, **overrides}


def split(
    queue_id: str, label: str, start: str, volume: int | None, period: str = "day"
) -> dict:
    return {
        "queue_id": queue_id,
        "queue_label": label,
        "interval_ts": at(start),
        "volume": volume,
        "period_type": period,
    }


def make_queue_report(
    queue_id: str, label: str, first: str, last: str | None = None, **measures
) -> dict:
    dates = {"date_start": day(first), "date_end": day(last or first)}
    return {"queue_id": queue_id, "queue_label": label, **dates, **measures}


def make_api_record(cdr_id: str, start: str | None, **fields) -> dict:
    """Build a call record in the phone system's API format."""
    return {
        "id": cdr_id,
        "to": {"id": MAIN},
        "start_time": start and f"2024-{start}",
        **fields,
    }


def make_response(response_id: int, body, **columns) -> dict:
    """Build a raw API response row, serializing the body to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"response_id": response_id, "fetched_at": NOW, "body": text, **columns}


def make_cdr_page(
    response_id: int, target_date: str, body, page_no: int = 1, account_id: int = 1
) -> dict:
    """Build a CDR page response. A list of records is wrapped as a final page."""
    body = {"result": body} if isinstance(body, list) else body
    return make_response(
        response_id,
        body,
        account_id=account_id,
        target_date=day(target_date),
        page_no=page_no,
    )


def make_queue_response(
    response_id: int, queue_id: str, target_date: str, body
) -> dict:
    return make_response(
        response_id, body, queue_id=queue_id, target_date=day(target_date)
    )
