"""Settled instalments, refinancing, customer versions, vintages and the daily close on hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import history, matching, schedule
from loanbook.operators.allocation import allocate_payments
from loanbook.operators.refinancing import refinancing_check
from loanbook.plans import closing, customers as registering, ledger, refresh, snapshots
from loanbook.sources.schemas import CUSTOMER_BATCH_SCHEMA, RAW_SCHEMAS, RAW_TABLES, REPAYMENT_BATCH_SCHEMA
from loanbook.sources.tables import Book
from loanbook.sources.warehouse import Warehouse

START = dt.date(2026, 1, 5)
day = lambda n: START + dt.timedelta(days=n)
LOANS, REPAYMENTS = RAW_SCHEMAS["loans"], RAW_SCHEMAS["repayments"]


def loan(i: int, start=START, total="400.00", customer=1, weeks=4) -> dict:
    """A made-up loan."""
    return dict(loan_id=i, customer_id=customer, branch_id=1, disbursement_date=start, loan_amount=D("300.00"), term_weeks=weeks, expected_total_payment=total and D(total))


def table(spark, rows: list[dict], schema):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def payments(spark, *rows):
    """Made-up payments: (loan, day, amount, days past due)."""
    return table(spark, [dict(repayment_id=i, loan_id=l, payment_date=d, amount_paid=a and D(a), days_past_due=late) for i, (l, d, a, late) in enumerate(rows)], REPAYMENTS)


def test_a_refund_reopens_an_instalment_until_it_is_covered_for_good(spark):
    paid = payments(spark, (1, day(0), "200.00", 0), (1, day(3), "-150.00", 0), (1, day(9), "60.00", 0), (1, day(9), None, 5), (1, day(20), "140.00", 0), (1, None, "900.00", 0), (1, day(90), "900.00", 0))
    found = allocate_payments(table(spark, [loan(1), loan(2), loan(3, total=None), loan(4, start=None), loan(5, start=day(40))], LOANS), paid, day(30))
    rows = {(r.loan_id, r.week): (str(r.amount_covered), r.settled_date, r.days_late) for r in found.collect()}
    assert rows == {
        (1, 0): ("100.00", day(9), 9),
        (1, 1): ("100.00", day(20), 13),
        (1, 2): ("50.00", None, 16),
        (1, 3): ("0.00", None, 9),
        **{(2, week): ("0.00", None, 30 - 7 * week) for week in range(4)},
    }


def test_early_and_excess_payments_settle_without_delay(spark):
    found = allocate_payments(table(spark, [loan(1)], LOANS), payments(spark, (1, day(-2), "1000.00", 0)), day(30)).collect()
    assert [(r.settled_date, r.days_late, str(r.amount_covered)) for r in found] == [(day(-2), 0, "100.00")] * 4


def test_refinancing_counts_what_was_owed_on_the_day(spark):
    loans = [loan(1), loan(2, start=day(10)), loan(3, start=day(10)), loan(4, start=day(30)), loan(5, start=day(31), customer=None), loan(6, start=day(1), total=None), loan(7, start=day(50), customer=2)]
    paid = payments(spark, (1, day(10), "100.00", 12), (1, day(11), "300.00", 40), (2, day(20), None, 7), (3, day(30), "399.99", None), (6, day(2), "1.00", 90))
    found = {r.loan_id: (r.open_loans, str(r.open_balance), r.worst_days_past_due) for r in refinancing_check(table(spark, loans, LOANS), paid).collect()}
    assert found == {6: (1, "400.00", None), 2: (1, "300.00", 12), 3: (1, "300.00", 12), 4: (2, "400.01", 7)}


def test_vintages_keep_their_loans_and_shares(spark, odd_dir):
    rows = jobs.vintage_curves(spark, odd_dir).groupBy("vintage_month", "months_since").agg(F.sum("number_of_loans").alias("loans"), F.sum("principal_share").alias("share")).collect()
    sizes: dict = {}
    for r in rows:
        assert r.share is None or r.share == pytest.approx(1.0)
        sizes.setdefault(r.vintage_month, set()).add(r.loans)
    assert rows and all(len(found) == 1 for found in sizes.values())


def test_only_changes_of_bucket_are_kept(spark):
    loans = table(spark, [loan(1), loan(2)], LOANS)
    paid = payments(spark, (1, day(-30), "1.00", -1), (1, day(40), "1.00", 0), (1, day(75), "1.00", 9), (1, day(76), "1.00", 3), (1, day(110), "1.00", 10))
    dates = history.month_ends("2026-01-01", "2026-06-30")
    found = sorted((r.loan_id, r.snapshot_date, r.delinquency_bucket, r.previous_bucket) for r in history.bucket_changes(loans, paid, dates).collect())
    assert found == [
        (1, dates[0], "90+ days", None),
        (1, dates[1], "Current", "90+ days"),
        (1, dates[2], "8-30 days", "Current"),
        (2, dates[0], "Current", None),
    ]


def test_one_far_off_loan_does_not_unbalance_the_numbering(spark):
    loans = table(spark, [loan(i) for i in [*range(2000), 10**15]], LOANS)
    numbered = schedule.number_repayments(loans, "2026-06-30")
    assert [r.repayment_id for r in numbered.orderBy("loan_id", "week").collect()] == list(range(1, 4 * 2001 + 1))


def person(i, state, hour, gender="F") -> tuple:
    """A made-up registration, received on 1 July at ``hour``."""
    at = None if hour is None else dt.datetime(2026, 7, 1) + dt.timedelta(hours=hour)
    return tuple({"customer_id": i, "gender": gender, "state": state, "received_at": at}.get(name) for name in CUSTOMER_BATCH_SCHEMA.fieldNames())


def test_customer_versions_open_on_change_only(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "versions"))
    given = spark.createDataFrame([person(1, "Norte", None), person(2, None, None)], CUSTOMER_BATCH_SCHEMA).drop("received_at")
    first = [person(1, "Norte", 1), person(1, "Sur", 2), person(1, "Sur", 3), person(1, "Norte", 4), person(2, None, 1), person(3, "x" * 50, 1), person(3, "x" * 51, 2), person(None, "Sur", 1), person(2, "a", 5), person(2, "b", 5)]
    feed = spark.createDataFrame(first + first[:2], CUSTOMER_BATCH_SCHEMA)
    versions = lambda df: sorted((r.customer_id, r.state or "", r.valid_from and r.valid_from.hour or 0, r.valid_to and r.valid_to.hour, r.is_current) for r in df.collect())
    expected = [(1, "Norte", 0, 2, False), (1, "Norte", 4, None, True), (1, "Sur", 2, 4, False), (2, "", 0, None, True), (3, "x" * 50, 1, None, True)]
    assert versions(registering.apply_registrations(wh, given, feed)) == expected
    assert versions(registering.apply_registrations(wh, given, feed)) == expected
    reasons = [r.reason for r in spark.table("versions_core.registration_quarantine").collect()]
    assert sorted(reasons) == ["conflict", "conflict", "null_key", "state_too_long"]
    late = spark.createDataFrame([person(1, "Este", 3)], CUSTOMER_BATCH_SCHEMA)
    registering.apply_registrations(wh, given, late)
    assert spark.table("versions_core.registration_quarantine").where("reason = 'conflict' and customer_id = 1").count() == 2


@pytest.mark.parametrize("stopped_in", ["refresh", "report", None])
def test_a_close_runs_once_and_survives_a_stop(spark, odd_dir, tmp_path, monkeypatch, stopped_in):
    root = str(tmp_path / f"close_{stopped_in}")
    expected = sorted(map(tuple, jobs.daily_close(spark, odd_dir).collect()), key=repr)
    if stopped_in:
        stop = lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped"))
        with monkeypatch.context() as patched:
            patched.setattr(closing, "warehouse_refresh" if stopped_in == "refresh" else "branch_movement", stop)
            with pytest.raises(RuntimeError):
                jobs.daily_close(spark, odd_dir, root=root)
    assert sorted(map(tuple, jobs.daily_close(spark, odd_dir, root=root).collect()), key=repr) == expected
    again = jobs.daily_close(spark, odd_dir, root=root).collect()
    assert sum(r.postings for r in again) == 0
    assert {r.branch_id: r.closing_balance for r in again} == {r[0]: r[4] for r in expected} == {r.branch_id: r.opening_balance for r in again}
    wh, given = Warehouse(spark, root), Book(spark, odd_dir)
    added = wh.read("raw", "repayments").count() - given.repayments.count()
    assert added == wh.read("raw", "repayment_outcomes").where("outcome = 'accepted'").count() > 0
    assert wh.read("core", "fact_repayment").count() == wh.read("raw", "repayments").count()
    dated = snapshots.read_history(wh)
    assert dated.where("snapshot_date = DATE'2026-07-07'").count() == wh.read("reconciliation", "portfolio_risk_by_region").count()
    assert dated.where("snapshot_date < DATE'2026-07-07'").count() == given.risk_snapshots.count()
    assert all(spark.catalog.tableExists(wh.table("raw", name)) for name in RAW_TABLES)
    assert set(refresh.MART_TABLES) <= {t.name for t in spark.catalog.listTables(f"{wh.name}_mart")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reassigned_loans_level_the_agents_of_a_branch(spark, request, folder):
    book = Book(spark, request.getfixturevalue(folder))
    moved = jobs.reassign_loans(spark, book.folder).collect()
    paid: dict = {}
    for r in book.repayments.where("amount_paid is not null").groupBy("loan_id").agg(F.sum("amount_paid").alias("paid")).collect():
        paid[r.loan_id] = r.paid
    owing = [r for r in book.loans.collect() if r.expected_total_payment is not None and r.expected_total_payment > paid.get(r.loan_id, 0)]
    active = {r.agent_id: r.branch_id for r in book.agents.where("active_flag").collect()}
    assert sorted((r.loan_id, r.branch_id or 0, r.old_agent_id or 0) for r in moved) == sorted((r.loan_id, r.branch_id or 0, r.agent_id or 0) for r in owing if r.agent_id not in active)
    load = dict.fromkeys(active, 0)
    for agent in [r.agent_id for r in owing if r.agent_id in active] + [r.new_agent_id for r in moved if r.new_agent_id is not None]:
        load[agent] += 1
    for r in moved:
        peers = [agent for agent, branch in active.items() if branch == r.branch_id and branch is not None]
        assert (r.new_agent_id is None) == (not peers)
        assert not peers or (r.new_agent_id in peers and load[r.new_agent_id] <= min(load[agent] for agent in peers) + 1)


def test_an_unidentified_payment_needs_a_single_candidate(spark):
    loans = table(spark, [loan(1), loan(2, total="800.00"), loan(3, total="1200.00"), loan(4, total="1200.00")], LOANS)
    missed = [(1, day(7), "0.00", 0), (2, day(0), "0.00", 0), (2, day(7), "200.00", 0), (2, day(7), "0.00", 0), (3, day(0), "0.00", 0), (4, day(0), "0.00", 0)]
    unknown = [(None, day(37), "100.00", 0), (99, day(38), "100.00", 0), (None, day(3), "200.00", 0), (98, day(4), "200.00", 0), (None, day(1), "300.00", 0), (None, None, "100.00", 0)]
    found = matching.match_unidentified_payments(loans, payments(spark, *missed, *unknown)).collect()
    assert sorted((r.repayment_id, r.candidates, r.matched_loan_id, r.matched_due_date) for r in found) == [
        (6, 1, 1, day(7)), (7, 0, None, None), (8, 1, None, None), (9, 1, None, None), (10, 2, None, None), (11, 0, None, None)
    ]


def test_closed_months_keep_their_rows(spark, odd_dir, tmp_path):
    root, book = str(tmp_path / "ledger"), Book(spark, odd_dir)
    first = sorted(map(tuple, jobs.month_end_close(spark, odd_dir, root=root).collect()), key=repr)
    assert sorted(map(tuple, jobs.month_end_close(spark, odd_dir, root=root).collect()), key=repr) == first
    late = book.repayments.selectExpr("loan_id", "DATE'2025-01-01' month", "amount_paid")
    again = ledger.close_months(Warehouse(spark, root), book.loans, late, "2026-07-31")
    assert sorted(map(tuple, again.collect()), key=repr) == first == sorted(map(tuple, spark.table("ledger_reconciliation.monthly_ledger").select(*again.columns).collect()), key=repr)
