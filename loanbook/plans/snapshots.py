"""The dated history of regional risk: a growing table, partitioned by snapshot date and load.

Earlier dates are never rewritten.  A date's rows are replaced by adding the
new set first and then taking the older ones out, so a stop in between leaves
both, and running the step again leaves one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.marts import as_date
from loanbook.sources.schemas import SNAPSHOT_SCHEMA
from loanbook.sources.warehouse import Warehouse

LAYER, SNAPSHOT_TABLE = "reconciliation", "portfolio_risk_snapshot"
COLUMNS = SNAPSHOT_SCHEMA.fieldNames()


def _exchange(wh: Warehouse, rows: DataFrame, load: str, older: list[str]) -> None:
    # A set has a few rows for each region, so one file holds it.
    named = rows.select(*COLUMNS).coalesce(1).withColumn("load", F.lit(load))
    wh.exchange(named, LAYER, SNAPSHOT_TABLE, older, by="snapshot_date")


def ensure_history(wh: Warehouse, given: DataFrame | None) -> None:
    """Create the history once, starting from ``given``."""
    if not wh.exists(LAYER, SNAPSHOT_TABLE) or not wh.loads(LAYER, SNAPSHOT_TABLE):
        _exchange(wh, given if given is not None else wh.spark.createDataFrame([], SNAPSHOT_SCHEMA), "given", [])


def read_history(wh: Warehouse) -> DataFrame:
    return wh.read(LAYER, SNAPSHOT_TABLE).select(*COLUMNS)


def append_set(wh: Warehouse, rows: DataFrame) -> None:
    """Add one more set, whatever its date already holds."""
    _exchange(wh, rows, "appended", [])


def replace_dates(wh: Warehouse, rows: DataFrame, days: list) -> None:
    """Make ``rows`` the only ones of ``days``; a day without new rows disappears."""
    dated = tuple(f"snapshot_date={as_date(day).isoformat()}/" for day in days)
    _exchange(wh, rows, "replaced", [part for part in wh.loads(LAYER, SNAPSHOT_TABLE) if part.startswith(dated)])


def store_refresh_set(wh: Warehouse, rows: DataFrame, as_of, only_set: bool) -> None:
    """Store a refresh's set, in place of one that a refresh stored for the same date before, or of all."""
    if only_set:
        return replace_dates(wh, rows, [as_of])
    own = f"snapshot_date={as_date(as_of).isoformat()}/load=refreshed."
    _exchange(wh, rows, "refreshed", [part for part in wh.loads(LAYER, SNAPSHOT_TABLE) if part.startswith(own)])
