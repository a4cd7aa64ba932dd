"""Loading the raw layer.

A batch is validated as a whole before anything is written, and a passing
batch becomes one load of a growing table, so a rejected or stopped load
leaves the raw table exactly as it was.  Raw tables keep their rows in the order
of arrival: a loan's repayments stay together, which keeps this table and all
that is made from it small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.batches import batch_passes, conform
from loanbook.sources.schemas import RAW_SCHEMAS
from loanbook.sources.warehouse import Warehouse


def start_raw(wh: Warehouse, table: str, given: DataFrame) -> None:
    """Let a raw table begin with the rows of ``given``, unless it has them."""
    wh.add(given.select(*RAW_SCHEMAS[table].fieldNames()), "raw", table, "given")


def append_batch(wh: Warehouse, batch: DataFrame, table: str) -> tuple[int, bool]:
    """Validate ``batch`` against the raw table and append it if it breaks no rule."""
    existing = wh.read("raw", table) if wh.exists("raw", table) else None
    rows_in, sound = batch_passes(batch, table, existing)
    if sound:
        wh.add(conform(batch, table), "raw", table, f"batch-{uuid.uuid4().hex}")
    return rows_in, sound


def load_raw_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Validate each given table and append it to the raw layer if it passes.

    One row per table: table_name, rows_in, rows_written, status ('loaded'
    or 'rejected').  Tables are judged independently.
    """
    wh = Warehouse(spark, root)
    wh.create_layers()
    rows = []
    for table, batch in tables.items():
        rows_in, ok = append_batch(wh, batch, table)
        rows.append((table, rows_in, rows_in if ok else 0, "loaded" if ok else "rejected"))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_written bigint, status string")


def append_feed(wh: Warehouse, batch: DataFrame, table: str, after_column: str) -> DataFrame:
    """Append an incoming feed to a raw table as one unit; one summary row."""
    rows_in, ok = append_batch(wh, batch, table)
    return wh.spark.createDataFrame(
        [(rows_in, rows_in if ok else 0, wh.read("raw", table).count(), "appended" if ok else "rejected")],
        f"rows_in bigint, rows_appended bigint, {after_column} bigint, status string",
    )
