"""Builders for small test inputs. All coins, prices and messages are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources.dataset import TABLE_SCHEMAS

DAY = "2026-04-15"


def at(time: str) -> datetime:
    """Parse an ISO string as a UTC datetime, using `DAY` if it contains only a time of day."""
    text = time if time[4:5] == "-" else f"{DAY}T{time}"
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_millis(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, with every column nullable."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_dataset(dataset_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


def append_data_file(dataset_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in a dataset directory."""
    table_dir = dataset_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[table], rows),
        table_dir / f"delivery-{file_index}.parquet",
    )


def get_data_file_mtimes(path: str) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of each data file under `path`."""
    files = (file for file in Path(path).rglob("part-*") if file.is_file())
    return {str(file.relative_to(path)): file.stat().st_mtime_ns for file in files}


def tick_message(seq: int, time: str, price, symbol="bitcoin") -> dict:
    body = {
        "symbol": symbol,
        "price_usd": price,
        "event_timestamp": at(time).isoformat(),
    }
    return {"seq": seq, "shard": 0, "received_at": at(time), "body": json.dumps(body)}


def trade_message(seq: int, time: str, price, pair="BTCUSDT", **fields) -> dict:
    data = {"s": pair, "p": str(price), "T": to_epoch_millis(at(time)), **fields}
    return {"seq": seq, "received_at": at(time), "body": json.dumps({"data": data})}


def bar(
    end: datetime | str, price: float = 100.0, symbol: str = "bitcoin", **columns
) -> dict:
    """Build a consistent single-tick bar, with optional overrides from `columns`."""
    end = at(end) if isinstance(end, str) else end
    prices = dict.fromkeys(schemas.double_columns(schemas.BARS), price)
    window = {
        "window_start": end - timedelta(minutes=1),
        "window_end": end,
        "event_timestamp": end,
    }
    return {
        "symbol": symbol,
        **prices,
        "price_stddev": 0.0,
        "record_count": 1,
        **window,
        **columns,
    }


def response(
    response_id: int, body, day: str = DAY, status: int | None = 200, **columns
) -> dict:
    """Build a raw API response record, serializing `body` as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "snapshot_date": day,
        "fetched_at": at("06:00"),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def _to_arrow_table(
    schema: StructType | str, rows: list[dict] | list[tuple]
) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
