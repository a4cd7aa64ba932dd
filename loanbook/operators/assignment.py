"""Sharing the open loans of absent agents among the active agents of the lending branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.measures import loans_with_totals, repayment_totals
from loanbook.session import checkpoint_dir


def numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add number: the place of each row within its ``group`` by ``order``, from 0, without gathering any group.

    Rows are cut into ranges of ``order``; a group's rows in a range follow
    those that it has in the ranges before.
    """
    checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(order).withColumn("range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(F.col(group).alias("of_group"), F.col("range").alias("of_range"), F.coalesce(earlier, F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("range", group).orderBy(order)) - 1
    placed = ranged.withColumn("within", within).join(offsets, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("range") == F.col("of_range")))
    return placed.withColumn("number", F.col("offset") + F.col("within")).select(*rows.columns, "number")


def shares(agents: DataFrame, waiting: DataFrame) -> DataFrame:
    """How many of a branch's waiting loans each active agent takes: agent_id, branch_id, first and taken.

    The least loaded agents are filled up to a common level, give or take one
    loan.  ``agents`` have branch_id and load, ``waiting`` branch_id and loans.
    """
    by_load = Window.partitionBy("branch_id").orderBy("load", "agent_id")
    joined = agents.join(waiting, "branch_id").withColumns({"place": F.row_number().over(by_load), "loads": F.sum("load").over(by_load.rowsBetween(Window.unboundedPreceding, 0))})
    # An agent takes part if the loans suffice to raise all agents before them to their load, and one more.
    part = joined.where(F.col("load") * F.col("place") - F.col("loads") < F.col("loans"))
    branch = Window.partitionBy("branch_id")
    total = F.col("loans") + F.sum("load").over(branch)
    members = F.count(F.lit(1)).over(branch)
    level = F.call_function("div", total, members)
    taken = level - F.col("load") + F.when(F.col("place") <= total % members, 1).otherwise(0)
    so_far = F.sum("taken").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    return part.withColumn("taken", taken).withColumn("first", F.coalesce(so_far, F.lit(0))).where("taken > 0").select("agent_id", "branch_id", "first", "taken")


def reassign_loans(loans: DataFrame, repayments: DataFrame, agents: DataFrame) -> DataFrame:
    """A new agent for every open loan whose agent is inactive, unknown or missing.

    Columns: loan_id, branch_id, old_agent_id and new_agent_id, an active agent
    of the loan's branch, NULL if it has none.  No agent who receives a loan
    ends with more than one open loan above another active agent of the branch.
    """
    owing = loans_with_totals(loans, repayment_totals(repayments)).where(F.col("outstanding") > 0).select("loan_id", "branch_id", "agent_id")
    active = agents.where("active_flag").select("agent_id", "branch_id")
    held = owing.groupBy("agent_id").agg(F.count(F.lit(1)).alias("load"))
    loaded = active.join(held, "agent_id", "left").select("agent_id", "branch_id", F.coalesce("load", F.lit(0)).alias("load"))
    waiting = numbered(owing.join(active.select("agent_id"), "agent_id", "left_anti").select("loan_id", "branch_id", "agent_id"), "branch_id", "loan_id")
    taking = shares(loaded, waiting.groupBy("branch_id").agg(F.count(F.lit(1)).alias("loans")))
    # One row for each loan an agent takes, so that loans and agents meet one to one.
    places = taking.select("branch_id", F.explode(F.sequence("first", F.col("first") + F.col("taken") - 1)).alias("number"), F.col("agent_id").alias("new_agent_id"))
    return waiting.join(places, ["branch_id", "number"], "left").select("loan_id", "branch_id", F.col("agent_id").alias("old_agent_id"), "new_agent_id")
