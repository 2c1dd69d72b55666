"""Builders for small test inputs. All cards, merchants and payments are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardvigil import schemas

START = datetime(2025, 3, 29, 23, 30, tzinfo=timezone.utc)

LYON = {"city": "Lyon", "lat": 45.764, "lon": 4.8357}
GENEVA = {"city": "Geneva", "lat": 46.2044, "lon": 6.1432}
BOSTON = {"city": "Boston", "lat": 42.3601, "lon": -71.0589}

TABLES = {
    "tx_messages": schemas.MESSAGE_SCHEMA,
    "merchant_messages": schemas.MESSAGE_SCHEMA,
    "payments": schemas.PAYMENT_SCHEMA,
    "fraud_reports": schemas.FRAUD_REPORT_SCHEMA,
    "terminal_tickets": schemas.TERMINAL_TICKET_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINE_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_iso_timestamp(ts: datetime) -> str:
    return (
        ts.astimezone(timezone.utc)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
        .replace(".000", "")
    )


def payment(seconds: float = 0, **fields) -> dict:
    """Build a payment with event and record timestamps `seconds` after `START`; `fields` override the defaults."""
    defaults = {
        "card_id": "card",
        "merchant_id": "shop",
        "merchant_name": "Corner Shop",
        "category": "GROCERY",
        "amount": 10.0,
        "currency": "EUR",
        "status": "APPROVED",
        "event_ts": at(seconds),
        "record_ts": at(seconds),
    }
    return defaults | LYON | fields


def to_log_records(rows: Iterable[dict]) -> list[dict]:
    """Fill in missing transaction IDs, log partitions and offsets, treating input order as arrival order."""
    return [
        {"tx_id": f"tx-{i}", "log_partition": 0, "log_offset": i} | row
        for i, row in enumerate(rows)
    ]


def payload(row: dict) -> dict:
    fields = {"tx_id": "tx", "timestamp": format_iso_timestamp(row["event_ts"])} | row
    return {name: fields[name] for name in schemas.TRANSACTION_FIELDS}


def as_message(row: dict) -> dict:
    """Convert a row from `to_log_records` to a raw feed message."""
    origin = {name: row[name] for name in schemas.ORIGIN_COLUMNS}
    return origin | {"msg_key": row["card_id"], "msg_value": json.dumps(payload(row))}


def make_message(key: str | None, value: str | None, seconds: float = 0) -> dict:
    return {"msg_key": key, "msg_value": value, "record_ts": at(seconds)}


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    fields = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_payments_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, to_log_records(rows), schemas.PAYMENT_SCHEMA)


def make_messages_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, to_log_records(rows), schemas.MESSAGE_SCHEMA)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
