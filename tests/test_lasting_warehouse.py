"""Jobs that write behave as promised when run again on the same warehouse, after a stop, and on other input."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import marts, reconciliation
from loanbook.plans import loading, refresh, snapshots
from loanbook.sources.schemas import RAW_TABLES
from loanbook.sources.tables import Book
from loanbook.sources.warehouse import Warehouse, signature

AS_OF = "2026-06-30"


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def raw(spark, folder: str) -> dict:
    return {name: Book(spark, folder).table(name) for name in RAW_TABLES}


def test_a_table_is_replaced_and_readable_by_name(spark, small_dir, odd_dir, tmp_path):
    root = str(tmp_path / "lending")
    first = rows(jobs.loan_status(spark, small_dir, root=root))
    assert rows(jobs.loan_status(spark, small_dir, root=root)) == first == rows(spark.table("lending_mart.loan_status"))
    jobs.loan_status(spark, odd_dir)
    assert rows(spark.table("lending_mart.loan_status")) == first
    assert rows(jobs.loan_status(spark, odd_dir, root=root)) == rows(spark.table("lending_mart.loan_status")) != first


def test_names_belong_to_one_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "a" / "shared")).create_layers()
    Warehouse(spark, str(tmp_path / "a" / "shared")).create_layers()
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "b" / "shared")).create_layers()


def test_a_snapshot_is_added_again_or_replaced(spark, small_dir, tmp_path):
    root, day = str(tmp_path / "dated"), "snapshot_date = DATE'2026-06-30'"
    once = jobs.portfolio_risk_snapshot(spark, small_dir, root=root).where(day).count()
    assert jobs.portfolio_risk_snapshot(spark, small_dir, root=root).where(day).count() == 2 * once
    assert jobs.snapshot_replace_date(spark, small_dir, root=root).where(day).count() == once
    given = Book(spark, small_dir).risk_snapshots
    stored = spark.table("dated_reconciliation.portfolio_risk_snapshot")
    assert rows(stored.where(f"not {day}").select(*given.columns)) == rows(given)


def expected_tables(spark, folder: str) -> dict:
    """What each job returns by itself, by layer and table."""
    names = {("core", n): n for n in refresh.CORE_TABLES if n != "dim_date"} | {("mart", n): n for n in refresh.MART_TABLES}
    names |= {("reconciliation", n): n for n in refresh.RECON_TABLES} | {("reconciliation", "portfolio_aging"): "recon_portfolio_aging"}
    return {table: rows(getattr(jobs, job)(spark, folder)) for table, job in names.items()}


@pytest.mark.parametrize("stopped_at", [3, 9, 17, 23])
def test_a_stopped_refresh_ends_like_an_uninterrupted_one(spark, odd_dir, tmp_path, stopped_at):
    root = str(tmp_path / f"stop{stopped_at}")
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.refresh_restart(spark, odd_dir, stop_after_written=stopped_at, root=root).collect()}
    wh, expected = Warehouse(spark, root), expected_tables(spark, odd_dir) if stopped_at == 9 else {}
    assert len(counts) == 23
    assert counts == {table: wh.read(*table).count() for table in counts}
    for table, content in expected.items():
        assert rows(wh.read(*table)) == content, table
    history = snapshots.read_history(wh).where(F.col("snapshot_date") == dt.date(2026, 6, 30))
    assert history.count() == counts["reconciliation", "portfolio_risk_by_region"]


def test_the_calendar_has_every_day_once(spark, odd_dir, tmp_path):
    jobs.core_refresh(spark, odd_dir, root=str(tmp_path / "days"))
    days = [r.full_date for r in spark.table("days_core.dim_date").select(F.col(spark.table("days_core.dim_date").columns[0]).cast("date").alias("full_date")).collect()]
    assert sorted(days) == [dt.date(2022, 1, 1) + dt.timedelta(n) for n in range(1826)]


def test_a_refresh_on_other_input_keeps_nothing_of_a_stopped_one(spark, small_dir, odd_dir, tmp_path):
    root = str(tmp_path / "inputs")

    def stop(event, layer, name):
        if name == "mart_delinquency":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.warehouse_refresh(spark, raw(spark, small_dir), None, root, AS_OF, on_event=stop)
    jobs.warehouse_refresh(spark, odd_dir, root=root)
    assert rows(spark.table("inputs_core.fact_loan")) == rows(Book(spark, odd_dir).loans)
    assert rows(spark.table("inputs_mart.loan_status")) == rows(jobs.loan_status(spark, odd_dir))


def test_a_repeated_refresh_builds_only_what_changed(spark, odd_dir, tmp_path):
    root, written = str(tmp_path / "again"), []
    note = lambda event, layer, name: written.append(name)
    arguments = spark, raw(spark, odd_dir), Book(spark, odd_dir).risk_snapshots, root
    refresh.warehouse_refresh(*arguments, AS_OF, on_event=note)
    assert len(written) == 23
    written.clear()
    refresh.warehouse_refresh(*arguments, AS_OF, on_event=note)
    assert written == ["portfolio_risk_snapshot"]
    jobs.fact_loan(spark, odd_dir, root=root)
    written.clear()
    refresh.warehouse_refresh(*arguments, "2026-05-31", on_event=note)
    assert "fact_loan" in written and "fact_repayment" not in written and "mart_delinquency" in written


def test_a_stop_costs_one_table_and_not_the_largest(spark, small_dir, tmp_path):
    """Of all tables, the shared totals included, only the one that was stopped is written twice."""
    jobs.refresh_restart(spark, small_dir, root=str(tmp_path / "costs"))
    builds = {table.name: len(list(table.iterdir())) for layer in ("shared", "core", "mart") for table in (tmp_path / "costs" / layer).iterdir()}
    assert {"repayment_totals", "loan_balances", *refresh.CORE_TABLES, *refresh.MART_TABLES} == set(builds)
    assert builds["repayment_summary"] == 1 and sorted(builds.values()) == [1] * 15 + [2]


def test_the_largest_mart_is_in_place_before_the_others_start(spark, small_dir, tmp_path):
    written = []
    refresh.warehouse_refresh(
        spark, raw(spark, small_dir), None, str(tmp_path / "order"), AS_OF, on_event=lambda event, layer, name: written.append((layer, name))
    )
    assert [name for layer, name in written if layer == "mart"][0] == "repayment_summary"


def test_a_signature_follows_the_files(spark, tmp_path):
    folder = str(tmp_path / "rows")
    spark.range(3).write.parquet(folder)
    first = signature([spark.read.parquet(folder)], "x")
    assert first and first == signature([spark.read.parquet(folder)], "x") != signature([spark.read.parquet(folder)], "y")
    spark.range(2).write.mode("append").parquet(folder)
    assert signature([spark.read.parquet(folder)], "x") != first
    assert signature([spark.range(3)], "x") == ""


def test_feeds_are_appended_whole_or_not_at_all(spark, small_dir, tmp_path):
    total = Book(spark, small_dir).repayments.count()
    out = jobs.append_repayment_batch(spark, small_dir, root=str(tmp_path / "rejecting")).first()
    assert (out.status, out.rows_appended, out.repayments_after) == ("rejected", 0, total)
    wh = Warehouse(spark, str(tmp_path / "accepting"))
    loading.start_raw(wh, "repayments", Book(spark, small_dir).repayments)
    # Made-up postings with fresh ids.
    good = spark.createDataFrame(
        [(9_000_000_001, 19999999, dt.date(2026, 7, 1), 12.345, 0, dt.datetime(2026, 7, 1, 9)),
         (9_000_000_002, None, None, None, None, dt.datetime(2026, 7, 1, 9))],
        "repayment_id bigint, loan_id bigint, payment_date date, amount_paid double, days_past_due int, received_at timestamp",
    )
    first = loading.append_feed(wh, good, "repayments", "repayments_after").first()
    assert first.status == "appended" and first.repayments_after == total + 2
    again = loading.append_feed(wh, good, "repayments", "repayments_after").first()
    assert again.status == "rejected" and again.repayments_after == total + 2
    amount = wh.read("raw", "repayments").where(F.col("repayment_id") == 9_000_000_001).first().amount_paid
    assert amount == decimal.Decimal("12.35")


def test_registrations_are_appended_if_they_are_sound(spark, small_dir, tmp_path):
    wh, given = Warehouse(spark, str(tmp_path / "people")), Book(spark, small_dir).customers
    loading.start_raw(wh, "customers", given)
    # Made-up customers.
    fresh = spark.createDataFrame(
        [(9_000_001, "F", 33, "Norte", 1, dt.date(2026, 7, 1), "Low"), (9_000_002, None, None, None, None, None, None)], given.schema
    )
    out = loading.append_feed(wh, fresh, "customers", "customers_after").first()
    assert (out.status, out.rows_appended, out.customers_after) == ("appended", 2, given.count() + 2)
    too_long = fresh.limit(1).selectExpr("customer_id + 10 customer_id", "'Male' gender", "age", "state", "branch_id", "registration_date", "risk_segment")
    assert loading.append_feed(wh, too_long, "customers", "customers_after").first().status == "rejected"


def test_loans_are_joined_to_their_totals_once(spark, small_dir, capsys):
    """Marts and controls read the loans with their totals instead of joining both again."""
    given = raw(spark, small_dir)
    totals, balances = refresh._shared_totals(spark, given)
    shared = balances, given["repayments"], totals
    for table in (marts.loan_status(*shared), reconciliation.loan_balance_check(*shared), reconciliation.missing_payments(*shared)):
        table.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 3 and "Join" not in plans and "Exchange" not in plans
