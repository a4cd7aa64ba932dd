"""Runnable jobs: each takes a session and a folder of input tables.

Every job reads the book's tables from ``data_dir`` (``<name>.parquet``) and
returns a DataFrame.  Jobs that write return what they wrote.  They take the
warehouse's location as ``root``, so that later runs replace, extend or resume
its tables; without it each run creates a warehouse of its own under the
session's ``spark.sql.warehouse.dir``.
The reporting date defaults to ``REPORTING_DATE``, the close of the book the
warehouse reports on; every job accepts another ``as_of``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import (
    allocation,
    assignment,
    batches,
    controls,
    core,
    history,
    kpis,
    marts,
    matching,
    models,
    provisioning,
    reconciliation as recon,
    refinancing,
    schedule,
    sketches,
)
from loanbook.plans import closing, customers, ledger, loading, refresh, snapshots
from loanbook.streaming import repayments as streams
from loanbook.session import fresh_location
from loanbook.sources.schemas import RAW_TABLES
from loanbook.sources.tables import Book
from loanbook.sources.warehouse import Warehouse

REPORTING_DATE = "2026-06-30"
# First and last month ends of the stored snapshot history.
HISTORY_FIRST = "2024-07-31"
HISTORY_LAST = "2026-05-31"
POINT_IN_TIME_DATE = "2025-12-31"
# The day on which the last incoming postings arrived.
CLOSING_DATE = "2026-07-07"


def _book(spark: SparkSession, data_dir: str) -> Book:
    return Book(spark, data_dir)


def published(layer: str, name: str):
    """Make a job write its result as ``layer.name``, replacing the previous table, and return it as stored.

    The job gains a ``root`` argument, the warehouse to write to; without it
    each run starts a warehouse of its own.
    """

    def wrap(job):
        @functools.wraps(job)
        def run(spark, data_dir, *args, root=None, **options):
            wh = Warehouse(spark, root or fresh_location(spark, "warehouse"))
            wh.replace(job(spark, data_dir, *args, **options), layer, name)
            return wh.read(layer, name)

        return run

    return wrap


def _raw(b: Book) -> dict[str, DataFrame]:
    return {name: b.table(name) for name in RAW_TABLES}


# -- core layer ---------------------------------------------------------------

@published("core", "dim_branch")
def dim_branch(spark, data_dir):
    return core.dim_branch(_book(spark, data_dir).branches)


@published("core", "dim_agent")
def dim_agent(spark, data_dir):
    return core.dim_agent(_book(spark, data_dir).agents)


@published("core", "dim_customer")
def dim_customer(spark, data_dir):
    return core.dim_customer(_book(spark, data_dir).customers)


@published("core", "fact_loan")
def fact_loan(spark, data_dir):
    return core.fact_loan(_book(spark, data_dir).loans)


@published("core", "fact_repayment")
def fact_repayment(spark, data_dir):
    return core.fact_repayment(_book(spark, data_dir).repayments)


# -- marts --------------------------------------------------------------------

@published("mart", "loan_portfolio")
def loan_portfolio(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.loan_portfolio(b.loans, b.customers, b.branches, b.agents)


@published("mart", "repayment_performance")
def repayment_performance(spark, data_dir):
    return marts.repayment_performance(_book(spark, data_dir).repayments)


@published("mart", "loan_status")
def loan_status(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.loan_status(b.loans, b.repayments)


@published("mart", "repayment_summary")
def repayment_summary(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.repayment_summary(b.repayments, b.loans)


@published("mart", "portfolio_aging")
def portfolio_aging(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.portfolio_aging(b.loans, b.repayments, b.branches, b.agents)


def portfolio_aging_null_current(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.portfolio_aging(b.loans, b.repayments, b.branches, b.agents, null_dpd_as_current=True)


@published("mart", "portfolio_overview")
def portfolio_overview(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.portfolio_overview(b.loans, b.repayments, b.branches)


@published("mart", "mart_delinquency")
def mart_delinquency(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return marts.mart_delinquency(b.loans, b.repayments, b.branches, as_of)


def mart_delinquency_capped(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return marts.mart_delinquency(b.loans, b.repayments, b.branches, as_of, cap_at_term=True)


def point_in_time_delinquency(spark, data_dir, as_of=POINT_IN_TIME_DATE):
    b = _book(spark, data_dir)
    return marts.point_in_time_delinquency(b.loans, b.repayments, b.branches, as_of)


@published("mart", "executive_overview")
def executive_overview(spark, data_dir):
    b = _book(spark, data_dir)
    return marts.executive_overview(b.loans, b.repayments, b.branches)


# -- reconciliation -----------------------------------------------------------

@published("reconciliation", "loan_balance_check")
def loan_balance_check(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.loan_balance_check(b.loans, b.repayments)


@published("reconciliation", "missing_payments")
def missing_payments(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.missing_payments(b.loans, b.repayments)


@published("reconciliation", "delinquency_check")
def delinquency_check(spark, data_dir):
    return recon.delinquency_check(_book(spark, data_dir).repayments)


@published("reconciliation", "branch_portfolio")
def branch_portfolio(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.branch_portfolio(b.loans, b.branches)


@published("reconciliation", "portfolio_aging")
def recon_portfolio_aging(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.recon_portfolio_aging(b.loans, b.repayments)


@published("reconciliation", "portfolio_risk_summary")
def portfolio_risk_summary(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.portfolio_risk_summary(recon.recon_portfolio_aging(b.loans, b.repayments))


@published("reconciliation", "portfolio_risk_by_region")
def portfolio_risk_by_region(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.portfolio_risk_by_region(recon.recon_portfolio_aging(b.loans, b.repayments), b.branches)


@published("reconciliation", "overpayment_check")
def overpayment_check(spark, data_dir):
    b = _book(spark, data_dir)
    return recon.overpayment_check(recon.loan_balance_check(b.loans, b.repayments))


def _snapshot(spark, data_dir, as_of, store, root=None):
    b = _book(spark, data_dir)
    wh = Warehouse(spark, root or fresh_location(spark, "snapshot"))
    snapshots.ensure_history(wh, b.risk_snapshots)
    aging = recon.recon_portfolio_aging(b.loans, b.repayments)
    store(wh, recon.risk_snapshot_rows(aging, b.branches, as_of))
    return snapshots.read_history(wh)


def portfolio_risk_snapshot(spark, data_dir, as_of=REPORTING_DATE, root=None):
    return _snapshot(spark, data_dir, as_of, snapshots.append_set, root)


def snapshot_replace_date(spark, data_dir, as_of=REPORTING_DATE, root=None):
    return _snapshot(spark, data_dir, as_of, lambda wh, rows: snapshots.replace_dates(wh, rows, [as_of]), root)


# -- refresh plans ------------------------------------------------------------

def core_refresh(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    return refresh.core_refresh(spark, _raw(b), root or fresh_location(spark, "warehouse"))


def mart_refresh(spark, data_dir, as_of=REPORTING_DATE, root=None):
    b = _book(spark, data_dir)
    return refresh.mart_refresh(spark, _raw(b), root or fresh_location(spark, "warehouse"), as_of)


def reconciliation_refresh(spark, data_dir, as_of=REPORTING_DATE, root=None):
    b = _book(spark, data_dir)
    return refresh.reconciliation_refresh(
        spark, _raw(b), b.risk_snapshots, root or fresh_location(spark, "warehouse"), as_of
    )


def warehouse_refresh(spark, data_dir, as_of=REPORTING_DATE, root=None):
    b = _book(spark, data_dir)
    return refresh.warehouse_refresh(
        spark, _raw(b), b.risk_snapshots, root or fresh_location(spark, "warehouse"), as_of
    )


class RefreshStopped(RuntimeError):
    """Raised to stop a refresh part-way."""


def refresh_restart(spark, data_dir, as_of=REPORTING_DATE, stop_after_written: int = 12, root=None):
    """Stop a refresh while a table is written but not yet in place, then run it again.

    The second run keeps the tables that the first one finished, builds the
    rest and stores the snapshot once.
    """
    b = _book(spark, data_dir)
    root = root or fresh_location(spark, "warehouse")
    written = []

    def stop(event, layer, name):
        if event == "written":
            written.append((layer, name))
            if len(written) == stop_after_written:
                raise RefreshStopped(f"stopped while publishing {layer}.{name}")

    try:
        refresh.warehouse_refresh(spark, _raw(b), b.risk_snapshots, root, as_of, on_event=stop)
    except RefreshStopped:
        pass
    return refresh.warehouse_refresh(spark, _raw(b), b.risk_snapshots, root, as_of)


# -- history ------------------------------------------------------------------

def snapshot_backfill(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    dates = history.month_ends(HISTORY_FIRST, HISTORY_LAST)
    rows = history.snapshot_backfill(b.loans, b.repayments, b.branches, dates)
    wh = Warehouse(spark, root or fresh_location(spark, "backfill"))
    snapshots.ensure_history(wh, b.risk_snapshots)
    snapshots.replace_dates(wh, rows, dates)
    return snapshots.read_history(wh).where(F.col("snapshot_date").isin(dates))


def risk_snapshot_trend(spark, data_dir):
    return history.risk_snapshot_trend(_book(spark, data_dir).risk_snapshots)


def roll_rate_matrix(spark, data_dir):
    b = _book(spark, data_dir)
    return history.roll_rate_matrix(b.loans, b.repayments, history.month_ends(HISTORY_FIRST, REPORTING_DATE))


def vintage_curves(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return history.vintage_curves(b.loans, b.repayments, as_of)


# -- schedule -----------------------------------------------------------------

def price_loans(spark, data_dir):
    return schedule.price_loans(_book(spark, data_dir).loans)


def repayment_schedule(spark, data_dir, as_of=REPORTING_DATE):
    return schedule.repayment_schedule(_book(spark, data_dir).loans, as_of)


def number_repayments(spark, data_dir, as_of=REPORTING_DATE):
    return schedule.number_repayments(_book(spark, data_dir).loans, as_of)


def effective_interest_rate(spark, data_dir):
    return schedule.effective_interest_rate(_book(spark, data_dir).loans)


def collection_efficiency(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return schedule.collection_efficiency(b.loans, b.repayments, as_of)


def maturity_ladder(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return schedule.maturity_ladder(b.loans, b.repayments, as_of)


def allocate_payments(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return allocation.allocate_payments(b.loans, b.repayments, as_of)


# -- dashboards ---------------------------------------------------------------

def executive_kpis(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.executive_kpis(b.loans, b.repayments)


def portfolio_breakdown(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.portfolio_breakdown(b.loans, b.repayments, b.branches)


def portfolio_by_term(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.portfolio_by_term(b.loans, b.repayments)


def delinquency_kpis(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return kpis.delinquency_kpis(b.loans, b.repayments, as_of)


def par_by_region(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.par_by_region(b.loans, b.repayments, b.branches)


def agent_monthly_collections(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.agent_monthly_collections(b.repayments, b.loans)


def disbursement_trend(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.disbursement_trend(b.loans, b.branches)


def customer_exposure(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.customer_exposure(b.loans, b.repayments, b.customers)


def top_customer_exposure(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.top_customer_exposure(b.loans, b.repayments)


def busiest_loans(spark, data_dir):
    return kpis.busiest_loans(_book(spark, data_dir).repayments)


def agent_performance(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.agent_performance(b.loans, b.repayments, b.agents)


def instalment_adherence(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return kpis.instalment_adherence(b.loans, b.repayments, as_of)


def aging_by_segment(spark, data_dir):
    b = _book(spark, data_dir)
    return kpis.aging_by_segment(b.loans, b.repayments, b.customers)


# -- controls and loading -----------------------------------------------------

def raw_profile(spark, data_dir):
    b = _book(spark, data_dir)
    return controls.raw_profile(_raw(b))


def orphan_references(spark, data_dir):
    b = _book(spark, data_dir)
    return controls.orphan_references(b.loans, b.customers, b.agents, b.branches, b.repayments)


def duplicate_postings(spark, data_dir):
    return controls.duplicate_postings(_book(spark, data_dir).repayments)


def early_payments(spark, data_dir):
    b = _book(spark, data_dir)
    return controls.early_payments(b.repayments, b.loans)


def future_loans(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return controls.future_loans(b.loans, b.repayments, as_of)


def repayment_batch_violations(spark, data_dir):
    b = _book(spark, data_dir)
    return batches.repayment_batch_violations(b.repayment_batch, b.repayments)


def customer_batch_violations(spark, data_dir):
    b = _book(spark, data_dir)
    return batches.customer_batch_violations(b.customer_batch, b.customers)


def load_raw_tables(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    return loading.load_raw_tables(spark, _raw(b), root or fresh_location(spark, "warehouse"))


def _feed_into(spark, data_dir, table, feed, after_column, root=None):
    wh = Warehouse(spark, root or fresh_location(spark, "warehouse"))
    b = _book(spark, data_dir)
    loading.start_raw(wh, table, b.table(table))
    return loading.append_feed(wh, b.table(feed), table, after_column)


def append_repayment_batch(spark, data_dir, root=None):
    return _feed_into(spark, data_dir, "repayments", "repayment_batch", "repayments_after", root)


def append_customer_batch(spark, data_dir, root=None):
    return _feed_into(spark, data_dir, "customers", "customer_batch", "customers_after", root)


def refinancing_check(spark, data_dir):
    b = _book(spark, data_dir)
    return refinancing.refinancing_check(b.loans, b.repayments)


def match_unidentified_payments(spark, data_dir):
    b = _book(spark, data_dir)
    return matching.match_unidentified_payments(b.loans, b.repayments)


def reassign_loans(spark, data_dir):
    b = _book(spark, data_dir)
    return assignment.reassign_loans(b.loans, b.repayments, b.agents)


def expected_credit_loss(spark, data_dir, as_of=REPORTING_DATE):
    b = _book(spark, data_dir)
    return provisioning.expected_credit_loss(b.loans, b.repayments, as_of)


def customer_history(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    return customers.apply_registrations(Warehouse(spark, root or fresh_location(spark, "warehouse")), b.customers, b.customer_batch)


def daily_close(spark, data_dir, as_of=CLOSING_DATE, root=None):
    b = _book(spark, data_dir)
    wh = Warehouse(spark, root or fresh_location(spark, "warehouse"))
    return closing.daily_close(wh, _raw(b), b.risk_snapshots, b.repayment_batch, as_of)


def month_end_close(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    wh = Warehouse(spark, root or fresh_location(spark, "warehouse"))
    return ledger.month_end_close(wh, b.loans, b.repayments, b.repayment_batch, REPORTING_DATE, CLOSING_DATE)


# -- sketches -----------------------------------------------------------------

def approx_customers_per_branch(spark, data_dir):
    return sketches.approx_customers_per_branch(_book(spark, data_dir).loans)


def approx_balance_quantiles(spark, data_dir):
    b = _book(spark, data_dir)
    return sketches.approx_balance_quantiles(b.loans, b.repayments, b.branches)


def approx_dpd_quantiles(spark, data_dir):
    b = _book(spark, data_dir)
    return sketches.approx_dpd_quantiles(b.repayments, b.loans)


def frequent_loans_approx(spark, data_dir):
    return sketches.frequent_loans_approx(_book(spark, data_dir).repayments)


# -- models -------------------------------------------------------------------

def par_model_train(spark, data_dir, root=None):
    """Train the portfolio-at-risk model, store it, and return its hold-out evaluation."""
    b = _book(spark, data_dir)
    data = models.par_training_rows(b.loans, b.customers, b.branches, b.repayments)
    path = (root or fresh_location(spark, "models")) + "/par_model"
    models.fit_par_model(data).write().save(path)
    return models.evaluate_par_model(data).withColumn("model_path", F.lit(path))


def par_model_score(spark, data_dir, root=None):
    """Train and store the model, then score every loan with the stored model."""
    from pyspark.ml import PipelineModel

    b = _book(spark, data_dir)
    data = models.par_training_rows(b.loans, b.customers, b.branches, b.repayments)
    path = (root or fresh_location(spark, "models")) + "/par_model"
    models.fit_par_model(data).write().save(path)
    return models.score_par(PipelineModel.load(path), b.loans, b.customers, b.branches)


def delinquency_forecast(spark, data_dir):
    b = _book(spark, data_dir)
    return models.delinquency_forecast(b.loans, b.repayments, history.month_ends(HISTORY_FIRST, REPORTING_DATE))



# -- streams ------------------------------------------------------------------

def _feed_path(data_dir: str, name: str) -> str:
    return streams.single_file(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_repayment_performance(spark, data_dir, root=None):
    return streams.stream_repayment_performance(
        spark, _feed_path(data_dir, "repayments"), root or fresh_location(spark, "stream")
    )


def stream_daily_collections(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    return streams.stream_daily_collections(
        spark, _feed_path(data_dir, "repayments"), b.loans, root or fresh_location(spark, "stream")
    )


def stream_risk_by_region(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    return streams.stream_risk_by_region(
        spark, _feed_path(data_dir, "repayments"), b.loans, b.branches, root or fresh_location(spark, "stream")
    )


def stream_par_alerts(spark, data_dir, root=None):
    return streams.stream_par_alerts(spark, _feed_path(data_dir, "repayments"), root or fresh_location(spark, "stream"))


def stream_repayment_ingest(spark, data_dir, root=None):
    b = _book(spark, data_dir)
    return streams.stream_repayment_ingest(
        spark, _feed_path(data_dir, "repayment_batch"), b.repayments, root or fresh_location(spark, "stream")
    )
