"""Checks for queries whose result SQL cannot state exactly: bounds, brute force and round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import marts, schedule
from loanbook.sources.tables import Book


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("loans", "repayments", "branches", "customers", "risk_snapshots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_effective_rate_solves_present_value(spark, small_dir):
    rates = {r.loan_id: r for r in jobs.effective_interest_rate(spark, small_dir).collect()}
    loans = Book(spark, small_dir).loans.collect()
    checked = 0
    for loan in loans:
        a, e, t = loan.loan_amount, loan.expected_total_payment, loan.term_weeks
        eligible = a is not None and e is not None and t is not None and t >= 2 and e > 0 and a * t > e
        assert (loan.loan_id in rates) == eligible
        if not eligible:
            continue
        r = rates[loan.loan_id].weekly_rate
        pv = sum(float(e) / t * (1 + r) ** (-k) for k in range(t))
        assert pv == pytest.approx(float(a), rel=1e-9)
        assert rates[loan.loan_id].annual_rate == pytest.approx((1 + r) ** 52 - 1, rel=1e-9, abs=1e-12)
        checked += 1
    assert checked > 100


def test_effective_rate_edge_rows(spark):
    # Made-up loans: priced at par (rate 0), under par (negative rate) and a 2-week term.
    rows = [(1, decimal.Decimal("1200.00"), 12, decimal.Decimal("1200.00")),
            (2, decimal.Decimal("1200.00"), 12, decimal.Decimal("1100.00")),
            (3, decimal.Decimal("100.00"), 2, decimal.Decimal("150.00"))]
    loans = spark.createDataFrame(rows, "loan_id bigint, loan_amount decimal(10,2), term_weeks int, expected_total_payment decimal(10,2)")
    got = {r.loan_id: r.weekly_rate for r in schedule.effective_interest_rate(loans).collect()}
    assert got[1] == pytest.approx(0.0, abs=1e-12)
    assert got[2] < 0
    # 100 = 75 + 75 / (1 + r)  ->  r = 2
    assert got[3] == pytest.approx(2.0, rel=1e-9)


def test_distinct_customers_within_five_percent(spark, odd_dir):
    exact = dict(duck(odd_dir, "SELECT branch_id, count(DISTINCT customer_id) FROM loans WHERE branch_id IS NOT NULL GROUP BY 1"))
    got = jobs.approx_customers_per_branch(spark, odd_dir).collect()
    assert {r.branch_id for r in got} == set(exact)
    for r in got:
        assert abs(r.distinct_customers - exact[r.branch_id]) <= 0.05 * exact[r.branch_id]


def _rank_ok(values: list, q: float, answer) -> bool:
    values = sorted(values)
    n = len(values)
    slack = 0.01 * n + 1
    return any(v == answer and abs((i + 1) - q * n) <= slack for i, v in enumerate(values))


def test_balance_quantiles_rank_bound(spark, odd_dir):
    rows = duck(odd_dir, """
        WITH t AS (SELECT loan_id, sum(amount_paid) p FROM repayments GROUP BY 1)
        SELECT b.region, l.expected_total_payment - coalesce(t.p, 0)
        FROM loans l LEFT JOIN t USING (loan_id) LEFT JOIN branches b ON b.branch_id = l.branch_id
        WHERE l.expected_total_payment IS NOT NULL""")
    groups: dict = {}
    for region, bal in rows:
        groups.setdefault(region, []).append(bal)
    for r in jobs.approx_balance_quantiles(spark, odd_dir).collect():
        vals = groups[r.region]
        assert r.number_of_loans == len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _rank_ok(vals, q, r[name]), (r.region, name)


def test_dpd_quantiles_rank_bound(spark, odd_dir):
    rows = duck(odd_dir, """SELECT l.branch_id, r.days_past_due FROM repayments r JOIN loans l USING (loan_id)
                            WHERE r.days_past_due IS NOT NULL""")
    groups: dict = {}
    for branch, dpd in rows:
        groups.setdefault(branch, []).append(dpd)
    got = jobs.approx_dpd_quantiles(spark, odd_dir).collect()
    assert {r.branch_id for r in got} == set(groups)
    for r in got:
        assert r.number_of_rows == len(groups[r.branch_id])
        assert _rank_ok(groups[r.branch_id], 0.5, r.p50)
        assert _rank_ok(groups[r.branch_id], 0.9, r.p90)


def test_frequent_loans_bounds(spark, odd_dir):
    n = duck(odd_dir, "SELECT count(*) FROM repayments")[0][0]
    counts = dict(duck(odd_dir, "SELECT loan_id, count(*) FROM repayments WHERE loan_id IS NOT NULL GROUP BY 1"))
    got = {r.loan_id: r.estimated_rows for r in jobs.frequent_loans_approx(spark, odd_dir).collect()}
    for loan, c in counts.items():
        if c >= 0.001 * n:
            assert loan in got
        if c < 0.0005 * n:
            assert loan not in got
    for loan, est in got.items():
        assert abs(est - counts[loan]) <= 0.0001 * n
    assert 19999999 in got


def test_numbering_does_not_depend_on_partitioning(spark, small_dir):
    loans = Book(spark, small_dir).loans
    a = schedule.number_repayments(loans.repartition(7), "2026-06-30").collect()
    b = schedule.number_repayments(loans.repartition(1).orderBy(F.col("loan_id").desc()), "2026-06-30").collect()
    assert sorted(a) == sorted(b)
    ids = sorted(r.repayment_id for r in a)
    assert ids == list(range(1, len(ids) + 1))
    ordered = sorted(a, key=lambda r: r.repayment_id)
    assert [(r.loan_id, r.week) for r in ordered] == sorted((r.loan_id, r.week) for r in a)


def test_delinquency_bands_on_made_up_loans(spark):
    # Made-up loans around the band edges: E = 2000, T = 12, as of 3 weeks after disbursement.
    as_of = "2026-06-30"
    start = dt.date(2026, 6, 9)
    loans = spark.createDataFrame(
        [(1, 1, start, 12, decimal.Decimal("2000.00"), decimal.Decimal("0.25")),
         (2, 1, start, 12, decimal.Decimal("2000.00"), decimal.Decimal("0.25")),
         (3, 1, start, 12, decimal.Decimal("2000.00"), decimal.Decimal("0.25")),
         (4, 99, dt.date(2026, 7, 3), 12, decimal.Decimal("2000.00"), None),
         (5, None, start, None, None, None)],
        "loan_id bigint, branch_id bigint, disbursement_date date, term_weeks int, "
        "expected_total_payment decimal(10,2), interest_rate decimal(5,2)",
    )
    reps = spark.createDataFrame(
        [(1, decimal.Decimal("500.00"), 0), (2, decimal.Decimal("499.99"), 0), (3, decimal.Decimal("0.00"), 5)],
        "loan_id bigint, amount_paid decimal(10,2), days_past_due int",
    )
    branches = spark.createDataFrame([(1, "Sur", "South")], "branch_id bigint, state string, region string")
    got = {r.loan_id: r for r in marts.mart_delinquency(loans, reps, branches, as_of).collect()}
    assert got[1].delinquency_bucket == "Current" and got[1].payment_gap == 0
    assert got[2].delinquency_bucket == "1-30 days"
    assert got[2].payment_gap == decimal.Decimal("0.010000")
    # 500 behind with weekly 166.67 is 21 days late.
    assert got[3].delinquency_bucket == "1-30 days"
    assert got[4].weeks_elapsed == 0 and got[4].delinquency_bucket == "Current" and got[4].region is None
    assert got[5].delinquency_bucket == "90+ days" and got[5].total_paid == 0


def test_zero_term_is_an_error(spark):
    loans = spark.createDataFrame(
        [(1, 1, dt.date(2026, 1, 1), 0, decimal.Decimal("10.00"), decimal.Decimal("0.20"))],
        "loan_id bigint, branch_id bigint, disbursement_date date, term_weeks int, "
        "expected_total_payment decimal(10,2), interest_rate decimal(5,2)",
    )
    reps = spark.createDataFrame([], "loan_id bigint, amount_paid decimal(10,2), days_past_due int")
    branches = spark.createDataFrame([], "branch_id bigint, state string, region string")
    with pytest.raises(Exception):
        marts.mart_delinquency(loans, reps, branches, "2026-06-30").collect()


def test_snapshot_replace_date_is_idempotent(spark, small_dir):
    first = sorted(jobs.snapshot_replace_date(spark, small_dir, as_of="2025-03-31").collect(), key=repr)
    again = sorted(jobs.snapshot_replace_date(spark, small_dir, as_of="2025-03-31").collect(), key=repr)
    assert first == again
    stored = duck(small_dir, "SELECT count(*) FROM risk_snapshots WHERE snapshot_date <> DATE '2025-03-31'")[0][0]
    dated = [r for r in first if r.snapshot_date == dt.date(2025, 3, 31)]
    assert len(first) == stored + len(dated)
    assert len({(r.region, r.delinquency_bucket) for r in dated}) == len(dated)


def test_par_model_quality(spark, request):
    data_dir = str(request.getfixturevalue("small_dir")).replace("sf0.001", "sf0.01")
    scores = jobs.par_model_score(spark, data_dir)
    labels = duck(data_dir, """SELECT loan_id, (max(days_past_due) > 30)::INT FROM repayments
                               WHERE days_past_due IS NOT NULL AND loan_id IS NOT NULL GROUP BY 1""")
    lab = dict(labels)
    rows = scores.collect()
    assert len(rows) == duck(data_dir, "SELECT count(*) FROM loans")[0][0]
    assert all(0.0 <= r.par_probability <= 1.0 and not math.isnan(r.par_probability) for r in rows)
    pairs = [(r.par_probability, lab[r.loan_id]) for r in rows if r.loan_id in lab]
    base = sum(y for _, y in pairs) / len(pairs)
    assert abs(sum(p for p, _ in pairs) / len(pairs) - base) <= 0.02
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_par_model_evaluation(spark, small_dir):
    """The held-out loans are a part of the labelled ones, and the model is stored where the row says."""
    from pyspark.ml import PipelineModel

    row = jobs.par_model_train(spark, small_dir).first()
    labelled = duck(small_dir, """SELECT count(DISTINCT r.loan_id) FROM repayments r JOIN loans USING (loan_id)
                                  WHERE days_past_due IS NOT NULL""")[0][0]
    assert 0 < row.holdout_loans < labelled / 2
    assert 0 <= row.holdout_auc <= 1 and 0 < row.holdout_base_rate < 1
    assert PipelineModel.load(row.model_path).stages


def test_par_model_evaluation_after_an_observed_query(spark, small_dir):
    """A session that has observed a query, as every replaced table does, can still evaluate a model."""
    from pyspark.sql import Observation

    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get["n"] == 3
    assert 0 < jobs.par_model_train(spark, small_dir).first().holdout_loans


def test_collections_move_repayments_twice(spark, small_dir, capsys):
    """Once to their loans and once to their groups, however large the loans are."""
    book = Book(spark, small_dir)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marts.repayment_summary(book.repayments, book.loans).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3  # one of them moves the loans


def test_raw_repayments_keep_their_order(spark, small_dir, tmp_path):
    from loanbook.plans.loading import start_raw
    from loanbook.sources.warehouse import Warehouse

    given, wh = Book(spark, small_dir).repayments.coalesce(1), Warehouse(spark, str(tmp_path / "ordered"))
    start_raw(wh, "repayments", given)
    assert wh.read("raw", "repayments").coalesce(1).collect() == given.collect()


def test_postings_are_judged_without_gathering_loaded_ids(spark, odd_dir, capsys):
    from loanbook.operators.feeds import judge_postings

    book = Book(spark, odd_dir)
    judge_postings(book.repayment_batch, book.repayments).explain()
    assert "LeftSemi" in capsys.readouterr().out
