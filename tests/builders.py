"""Builders for small test tables. All places, groups and incidents are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tocsin.schemas import DERIVED_FIELDS, DOCUMENT_SCHEMA, LOG_SCHEMA, RAW_FIELDS
from tocsin.session import BROADCAST_BYTES, CSV_BLOCK_BYTES, HOT_KEY_ROWS

START = datetime(2024, 3, 1, tzinfo=UTC)

# Force the large-scale code paths on small tables: no broadcasts, salted keys, split files.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: -1,
    HOT_KEY_ROWS: 5,
    CSV_BLOCK_BYTES: 1400,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TIMESTAMP = pa.timestamp("us", "UTC")
_DOCUMENT_FIELDS = [
    f for f in to_arrow_schema(DOCUMENT_SCHEMA) if f.name not in DERIVED_FIELDS
]

SCHEMAS = {
    "csv_files": pa.schema(
        {"file_path": _TEXT, "modified_at": _TIMESTAMP, "content": _TEXT}
    ),
    "csv_rows": pa.schema(
        {"row_id": _LONG} | dict.fromkeys(("source_file", *RAW_FIELDS), _TEXT)
    ),
    "topic_messages": pa.schema(
        [f for f in to_arrow_schema(LOG_SCHEMA) if f.name != "key"]
    ),
    "index_requests": pa.schema(
        {"request_seq": _LONG, "sent_at": _TIMESTAMP}
        | {field.name: _TEXT for field in _DOCUMENT_FIELDS}
    ),
    "incident_docs": pa.schema(_DOCUMENT_FIELDS),
    "saved_searches": pa.schema(
        {"search_id": _LONG, "query_text": _TEXT, "year_from": _INT, "year_to": _INT}
    ),
    "watch_areas": pa.schema(
        {
            "area_id": _LONG,
            "area_name": _TEXT,
            "lat": _REAL,
            "lon": _REAL,
            "radius_km": _REAL,
        }
    ),
    "stop_words": pa.schema({"word": _TEXT}),
}


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``table_name``. Missing fields default to null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def documents(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create an ``incident_docs`` DataFrame. Event ids default to ``e000``, ``e001`` and so on."""
    rows_with_ids = ({"eventid": f"e{i:03d}"} | row for i, row in enumerate(rows))
    return make_df(spark, "incident_docs", rows_with_ids)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_log_entry(
    seq: int, value: bytes | None, minute: float | None = None, partition: int = 0
) -> dict:
    """Build a log entry timestamped ``minute`` minutes (default: ``seq``) after ``START``."""
    return {
        "msg_seq": seq,
        "topic_partition": partition,
        "topic_offset": seq,
        "broker_ts": START + timedelta(minutes=seq if minute is None else minute),
        "value": value,
    }


def message(seq: int, minute: float | None = None, **fields: object) -> dict:
    return make_log_entry(seq, json.dumps(fields).encode(), minute)


def make_point(lat: float | None, lon: float | None) -> dict:
    return {"lat": lat, "lon": lon}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
