"""Intermediate results in the cluster's shared checkpoint folder, and broadcasts behind a size check."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed, so that a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table beside the checkpoints and read back.

    For loops: unlike a checkpoint, a table brings no facts about earlier steps
    into the plan, which would make planning slower with every step.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is, for a shuffled join.

    Pass narrow rows that are already stored, as the count reads them once.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
