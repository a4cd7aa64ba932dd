"""Warehouse refresh: rebuild core, marts and reconciliation for one reporting date.

One ``as_of`` is resolved per run and used by every table.  Each table is
replaced as a whole (see ``Warehouse``), so a stopped refresh never leaves a
half-written one.  A table remembers the input files and date that it was made
from, and a refresh leaves tables alone that were made from its own: run again
after a stop, it builds only what is missing, and on other input everything.
The risk snapshot of ``as_of`` is stored once, however often the step had run.

Tables that do not depend on each other are written at the same time.  The
per-loan repayment aggregate (paid, worst days past due, rows) is computed once
and stored in the ``shared`` layer, and so is its join with the loans; every mart
and control reuses them instead of reading the largest table, or joining, again,
and so does a refresh that is run again after a stop.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.measures import loans_with_totals, repayment_totals
from loanbook.operators import core, marts, reconciliation as recon
from loanbook.operators.marts import as_date
from loanbook.plans.snapshots import SNAPSHOT_TABLE, ensure_history, store_refresh_set
from loanbook.session import fresh_location
from loanbook.sources.warehouse import Warehouse, signature

CORE_TABLES = ("dim_branch", "dim_agent", "dim_customer", "dim_date", "fact_loan", "fact_repayment")
MART_TABLES = (
    "loan_portfolio", "repayment_performance", "loan_status", "repayment_summary",
    "portfolio_aging", "portfolio_overview", "mart_delinquency", "executive_overview",
)
RECON_TABLES = (
    "loan_balance_check", "missing_payments", "delinquency_check", "branch_portfolio",
    "portfolio_aging", "portfolio_risk_summary", "portfolio_risk_by_region", "overpayment_check",
)
# Change it when a table's rules change, so that the next refresh rebuilds what older rules made.
RULES = "1"
WRITERS = 4

Event = Callable[[str, str, str], None]


def _build(wh: Warehouse, layer: str, builders: dict[str, Callable[[], DataFrame]], inputs: str, on_event) -> None:
    """Replace the tables of ``builders`` that were not made from ``inputs``, several at a time."""
    missing = [name for name in builders if not wh.is_made_from(layer, name, inputs)]

    def write(name: str) -> None:
        wh.replace(builders[name](), layer, name, made_from=inputs, on_event=on_event)

    with ThreadPoolExecutor(WRITERS) as pool:
        done = [pool.submit(inheritable_thread_target(wh.spark)(write), name) for name in missing]
        try:
            for each in done:
                each.result()
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise


def refresh_core(wh: Warehouse, raw: dict[str, DataFrame], inputs: str, on_event=None) -> None:
    builders = {
        "dim_branch": lambda: core.dim_branch(raw["branches"]),
        "dim_agent": lambda: core.dim_agent(raw["agents"]),
        "dim_customer": lambda: core.dim_customer(raw["customers"]),
        "dim_date": lambda: core.dim_date(wh.spark),
        "fact_loan": lambda: core.fact_loan(raw["loans"]),
        "fact_repayment": lambda: core.fact_repayment(raw["repayments"]),
    }
    _build(wh, "core", builders, inputs, on_event)


def core_frames(wh: Warehouse) -> dict[str, DataFrame]:
    """The core tables under the names the operators use."""
    return {
        "branches": wh.read("core", "dim_branch"),
        "agents": wh.read("core", "dim_agent"),
        "customers": wh.read("core", "dim_customer"),
        "loans": wh.read("core", "fact_loan"),
        "repayments": wh.read("core", "fact_repayment"),
    }


def _shared_totals(
    spark: SparkSession, c: dict[str, DataFrame], root: str | None = None, inputs: str = ""
) -> tuple[DataFrame, DataFrame]:
    """The repayment totals per loan id, and every loan with its own.

    Both are kept in the warehouse at ``root``, or in one of their own, and
    read from there if they were made from ``inputs``.
    """
    wh = Warehouse(spark, root or fresh_location(spark, "totals"))
    _build(wh, "shared", {"repayment_totals": lambda: repayment_totals(c["repayments"])}, inputs, None)
    totals = wh.read("shared", "repayment_totals")
    _build(wh, "shared", {"loan_balances": lambda: loans_with_totals(c["loans"], totals)}, inputs, None)
    return totals, wh.read("shared", "loan_balances")


def refresh_marts(
    wh: Warehouse, c: dict[str, DataFrame], as_of, inputs: str, totals: DataFrame, balances: DataFrame, on_event=None
) -> None:
    """Replace the marts; ``totals`` and ``balances`` are the shared aggregate and its join with the loans.

    The collections summary joins every repayment and costs more than all other
    marts together.  It is in place before they start, so that a stop among
    them never costs it again.
    """
    L, R, B, A, C = balances, c["repayments"], c["branches"], c["agents"], c["customers"]
    _build(wh, "mart", {"repayment_summary": lambda: marts.repayment_summary(R, L)}, inputs, on_event)
    builders = {
        "loan_portfolio": lambda: marts.loan_portfolio(L, C, B, A),
        "repayment_performance": lambda: marts.repayment_performance(R, totals),
        "loan_status": lambda: marts.loan_status(L, R, totals),
        "portfolio_aging": lambda: marts.portfolio_aging(L, R, B, A, totals=totals),
        "portfolio_overview": lambda: marts.portfolio_overview(L, R, B, totals),
        "mart_delinquency": lambda: marts.mart_delinquency(L, R, B, as_of, totals=totals),
        "executive_overview": lambda: marts.executive_overview(L, R, B, totals),
    }
    _build(wh, "mart", builders, inputs, on_event)


def refresh_reconciliation(
    wh: Warehouse,
    c: dict[str, DataFrame],
    history: DataFrame | None,
    as_of,
    inputs: str,
    totals: DataFrame,
    balances: DataFrame,
    only_set: bool = False,
    on_event=None,
) -> None:
    """Replace the reconciliation tables and store the snapshot of ``as_of``, with ``only_set`` as its date's only one."""
    L, R, B = balances, c["repayments"], c["branches"]
    aging = recon.recon_portfolio_aging(L, R, totals)
    builders = {
        "loan_balance_check": lambda: recon.loan_balance_check(L, R, totals),
        "missing_payments": lambda: recon.missing_payments(L, R, totals),
        "delinquency_check": lambda: recon.delinquency_check(R, totals),
        "branch_portfolio": lambda: recon.branch_portfolio(L, B),
        "portfolio_aging": lambda: aging,
        "portfolio_risk_summary": lambda: recon.portfolio_risk_summary(aging),
        "portfolio_risk_by_region": lambda: recon.portfolio_risk_by_region(aging, B),
        "overpayment_check": lambda: recon.overpayment_check(recon.loan_balance_check(L, R, totals)),
    }
    _build(wh, "reconciliation", builders, inputs, on_event)
    ensure_history(wh, history)
    store_refresh_set(wh, recon.risk_snapshot_rows(aging, B, as_of), as_of, only_set)
    if on_event:
        on_event("written", "reconciliation", SNAPSHOT_TABLE)


def _counts(wh: Warehouse, tables: list[tuple[str, str]], with_layer: bool) -> DataFrame:
    rows = [(layer, name, wh.rows(layer, name)) for layer, name in tables]
    if with_layer:
        return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
    return wh.spark.createDataFrame([(n, c) for _, n, c in rows], "table_name string, row_count bigint")


def core_refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the six core tables; one row per table with its row count."""
    wh = Warehouse(spark, root)
    refresh_core(wh, raw, signature(raw.values(), RULES))
    return _counts(wh, [("core", n) for n in CORE_TABLES], with_layer=False)


def mart_refresh(spark: SparkSession, core_tables: dict[str, DataFrame], root: str, as_of) -> DataFrame:
    """Replace the eight marts from the given core tables for ``as_of``; one row per mart."""
    wh = Warehouse(spark, root)
    inputs = signature(core_tables.values(), RULES, as_date(as_of))
    refresh_marts(wh, core_tables, as_of, inputs, *_shared_totals(spark, core_tables, root, inputs))
    return _counts(wh, [("mart", n) for n in MART_TABLES], with_layer=False)


def reconciliation_refresh(
    spark: SparkSession, core_tables: dict[str, DataFrame], history: DataFrame | None, root: str, as_of
) -> DataFrame:
    """Replace the eight reconciliation tables and add the ``as_of`` risk snapshot; one row per table."""
    wh = Warehouse(spark, root)
    inputs = signature(core_tables.values(), RULES, as_date(as_of))
    refresh_reconciliation(wh, core_tables, history, as_of, inputs, *_shared_totals(spark, core_tables, root, inputs))
    return _counts(wh, [("reconciliation", n) for n in (*RECON_TABLES, SNAPSHOT_TABLE)], with_layer=False)


def warehouse_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    history: DataFrame | None,
    root: str,
    as_of,
    only_set: bool = False,
    on_event: Event | None = None,
) -> DataFrame:
    """Rebuild core, marts and reconciliation for ``as_of`` and store its risk snapshot.

    The snapshot joins the sets that the history has for its date, or with
    ``only_set`` takes their place.  Returns one row per written table (23):
    layer, table_name and row_count.
    """
    wh = Warehouse(spark, root)
    wh.create_layers()
    files = signature(raw.values(), RULES)
    refresh_core(wh, raw, files, on_event)
    inputs = signature(raw.values(), RULES, as_date(as_of)) if files else ""
    c = core_frames(wh)
    shared = _shared_totals(spark, c, root, files)
    refresh_marts(wh, c, as_of, inputs, *shared, on_event)
    refresh_reconciliation(wh, c, history, as_of, inputs, *shared, only_set, on_event)
    names = [("core", n) for n in CORE_TABLES] + [("mart", n) for n in MART_TABLES]
    names += [("reconciliation", n) for n in (*RECON_TABLES, SNAPSHOT_TABLE)]
    return _counts(wh, names, with_layer=True)
