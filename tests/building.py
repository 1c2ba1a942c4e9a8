"""Helpers for building small test tables and for writing and reading directory trees."""

import hashlib
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from partflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def random_bytes(size: int, seed: object = 0) -> bytes:
    """Return pseudorandom bytes that are deterministic for a given size and seed."""
    return random.Random(f"{size}/{seed}").randbytes(size)


def md5(content: bytes) -> str:
    """Return the MD5 hex digest of ``content``."""
    return hashlib.md5(content).hexdigest()


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema."""
    fields = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def append_table_file(folder: Path, name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to an input table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows), table_dir / f"{file_index}.parquet"
    )


def write_tree(folder: Path, files: dict[str, bytes]) -> Path:
    """Write files under ``folder`` from a mapping of relative path to content."""
    for relative_path, content in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
    return folder


def read_tree(folder: Path) -> dict[str, bytes]:
    """Return the contents of all files under ``folder``, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
