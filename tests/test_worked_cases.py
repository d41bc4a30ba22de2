"""More small tables with answers worked out by hand. All ids, names, dates and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import subscriptions as subscription_jobs
from tillroll.plans import delivery, kpis, ledger, loyalty, subscriptions
from tillroll.sources import SCHEMAS, read_latest

D, TS = dt.date, dt.datetime


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols or df.columns) for r in df.collect())


# ---------------------------------------------------------------- keys that go on


def test_plan_keys_go_on_over_loads_and_replays(spark, scratch):
    log = lambda rows: _table(spark, "subscriptions", rows)
    january = [(2, 0, D(2020, 1, 5)), (1, 0, D(2020, 1, 9)), (2, 1, D(2020, 1, 12)), (2, 1, D(2020, 1, 12)), (3, None, D(2020, 1, 2))]
    february = [(1, 1, D(2020, 2, 1)), (1, 2, D(2020, 2, 1)), (4, 0, D(2020, 2, 3)), (2, 4, D(2020, 2, 29))]
    read = lambda: _rows(read_latest(spark, scratch, ["period_id"], subscription_jobs.PERIOD_SCHEMA))
    end = D(9999, 12, 31)
    subscription_jobs.load_plan_history(log(january), scratch, D(2020, 1, 1))
    first = [(1, 1, 0, D(2020, 1, 9), end), (2, 2, 0, D(2020, 1, 5), D(2020, 1, 11)), (3, 2, 1, D(2020, 1, 12), end)]
    assert read() == first
    for _ in range(2):
        subscription_jobs.load_plan_history(log(january + february), scratch, D(2020, 2, 1))
        subscription_jobs.load_plan_history(log(january), scratch, D(2020, 1, 1))
        assert read() == [
            (1, 1, 0, D(2020, 1, 9), D(2020, 1, 31)), first[1], (3, 2, 1, D(2020, 1, 12), D(2020, 2, 28)),
            (4, 1, 2, D(2020, 2, 1), end), (5, 2, 4, D(2020, 2, 29), end), (6, 4, 0, D(2020, 2, 3), end),
        ]


# ---------------------------------------------------------------- deliveries under way


def test_peak_load_past_midnight(spark):
    ride = lambda day, hour, minute, duration, cancelled=None: (None, None, TS(2021, 3, day, hour, minute), None, duration, cancelled)
    rides = [
        ride(1, 12, 0, 30), ride(1, 12, 30, 10),  # one ends as the other begins
        ride(1, 23, 50, 20), ride(1, 23, 55, 5), ride(1, 23, 58, 2 * 1440 + 10),  # the second ends at midnight, the third two days later
        ride(2, 0, 5, 10), ride(2, 9, 0, 0), ride(2, 9, 0, None), ride(2, 9, 0, 50, "Customer"), (None, None, None, None, 20, None),
    ]
    table = spark.createDataFrame(rides, "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, cancellation string")
    assert _rows(delivery.peak_load(table)) == [
        (D(2021, 3, 1), 3, TS(2021, 3, 1, 23, 58)), (D(2021, 3, 2), 3, TS(2021, 3, 2, 0, 5)),
        (D(2021, 3, 3), 1, TS(2021, 3, 3)), (D(2021, 3, 4), 1, TS(2021, 3, 4)),
    ]
    assert delivery.peak_load(table.limit(0)).count() == 0


# ---------------------------------------------------------------- bank


@pytest.fixture
def txns(spark):
    return _table(spark, "customer_transactions", [
        (1, D(2020, 2, 11), "deposit", 30), (1, D(2020, 2, 11), "purchase", 10), (1, D(2020, 2, 21), None, 50),
        (1, D(2020, 4, 1), "deposit", 30), (1, D(2020, 4, 1), "deposit", None), (2, D(2020, 4, 30), "withdrawal", 8),
    ])


def test_statement_weighs_balances_by_days(txns):
    # February 2020: 10 days at 0, 10 at 20, 9 at -30.
    assert _rows(ledger.monthly_statement(txns)) == [
        (1, D(2020, 2, 1), 0, 30, 60, -30, -30, pytest.approx((200 - 270) / 29)),
        (1, D(2020, 3, 1), -30, 0, 0, -30, -30, -30.0),
        (1, D(2020, 4, 1), -30, 30, 0, 0, 0, 0.0),
        (2, D(2020, 4, 1), 0, 0, 8, -8, -8, pytest.approx(-8 / 30)),
    ]


def test_statement_laws(txns):
    rows = _rows(ledger.monthly_statement(txns))
    for customer, _, opening, paid_in, paid_out, closing, *_ in rows:
        assert opening + paid_in - paid_out == closing
    for before, after in zip(rows, rows[1:]):
        assert after[2] == (before[5] if before[0] == after[0] else 0)


def test_overdrafts(txns):
    assert _rows(ledger.overdraft_periods(txns)) == [(1, D(2020, 2, 21), D(2020, 3, 31), -30), (2, D(2020, 4, 30), D(9999, 12, 31), -8)]


def test_flows_take_the_latest_allocation_that_still_holds(spark, txns):
    nodes = [
        (1, 5, "E", 1, D(2020, 2, 1), D(2020, 3, 1)), (1, 5, "E", 2, D(2020, 2, 5), D(2020, 2, 12)),  # the later one ends first
        (1, 4, "D", 9, D(2020, 4, 1), D(9999, 12, 31)), (1, 5, "E", 1, D(2020, 4, 1), D(9999, 12, 31)),  # a tie: the higher region
    ]
    got = ledger.node_flows(txns, _table(spark, "customer_nodes", nodes * 2)).collect()
    assert {tuple(r) for r in got} == {
        (D(2020, 2, 1), 5, 2, 2, 1, 30, 10), (D(2020, 2, 1), 5, 1, 1, 1, 0, 50),
        (D(2020, 4, 1), 5, 1, 2, 1, 30, 0), (D(2020, 4, 1), None, None, 1, 1, 0, 8),
    }


# ---------------------------------------------------------------- restaurant


def test_dish_pairs_count_visits(spark):
    menu = _table(spark, "menu", [(1, "soup", 4), (2, "rice", 3), (3, "tea", None)])
    day = lambda n: D(2021, 5, n)
    bought = [("a", day(1), 2), ("a", day(1), 1), ("a", day(1), 1), ("A", day(1), 1), ("a", day(2), 1), ("a", day(2), 2), ("b", day(2), 3), ("b", day(2), 77),
              (None, day(1), 1), (None, day(1), 3), ("c", None, 1), ("c", None, 2)]
    # Four visits; soup is in three of them, rice in two, both together in two.
    for purchases in (bought, bought * 2):
        assert _rows(loyalty.dish_pairs(_table(spark, "purchases", purchases), menu)) == [(1, 2, "soup", "rice", 2, pytest.approx(2 * 4 / (3 * 2)))]


def test_winback(spark):
    menu = _table(spark, "menu", [(1, "soup", 4)])
    day = lambda n: D(2021, 5, n)
    rows = [("gone", day(1), 1), ("gone", day(4), 1), ("gone", day(4), 9), ("slow", day(1), 1), ("slow", day(15), 1), ("once", day(1), 1), ("odd", day(2), 9), ("odd", day(3), None), (None, day(20), 1)]
    got = {tuple(r) for r in loyalty.winback_list(_table(spark, "purchases", rows), menu).collect()}
    assert got == {("gone", 2, day(4), 3, 16, 8), ("odd", 2, day(3), 1, 17, None)}


# ---------------------------------------------------------------- subscriptions


@pytest.fixture
def log(spark):
    plans = _table(spark, "plans", [(0, "trial", Decimal(0)), (1, "basic monthly", Decimal(10)), (3, "pro annual", Decimal(90)), (4, "churn", None)])
    rows = [
        (1, 0, D(2020, 1, 10)), (1, 1, D(2020, 1, 17)), (1, 4, D(2020, 3, 20)),  # pays 17 January, February and March
        (2, 0, D(2020, 1, 30)), (2, 4, D(2020, 2, 6)), (2, 4, D(2020, 2, 6)),  # never pays; exported twice
        (3, 0, D(2020, 3, 1)), (3, 3, D(2020, 3, 8)),
        (4, 1, D(2020, 2, 25)),  # no trial, so in no cohort: pays 25 February, March and April
        (5, None, D(2020, 7, 1)), (6, 0, D(2020, 4, 28)),
    ]
    return subscriptions.change_log(_table(spark, "subscriptions", rows), plans)


def test_cohort_value_adds_up(log):
    got = _rows(kpis.cohort_lifetime_value(log))
    assert got == [
        (D(2020, 1, 1), 0, 2, Decimal(10), 5.0), (D(2020, 1, 1), 1, 2, Decimal(20), 10.0), (D(2020, 1, 1), 2, 2, Decimal(30), 15.0), (D(2020, 1, 1), 3, 2, Decimal(30), 15.0),
        (D(2020, 3, 1), 0, 1, Decimal(90), 90.0), (D(2020, 3, 1), 1, 1, Decimal(90), 90.0), (D(2020, 4, 1), 0, 1, Decimal(0), 0.0),
    ]


def test_monthly_customer_states(log):
    month = lambda m: D(2020, m, 1)
    assert _rows(kpis.customer_base(log)) == [(month(1), 2, 1, 2), (month(2), 2, 2, 0), (month(3), 2, 2, 1), (month(4), 3, 2, 1)]
    rates = {r.month: (r.churn_pct, r.growth_pct) for r in kpis.churn_and_growth(log).collect()}
    assert rates == {month(1): (None, None), month(2): (50.0, 0.0), month(3): (50.0, 0.0), month(4): (0.0, 50.0)}
    revenue = {r.month: (r.revenue, r.per_active, r.per_paying) for r in kpis.revenue_per_customer(log).collect()}
    assert revenue == {month(1): (10, 5.0, 10.0), month(2): (20, 10.0, 10.0), month(3): (110, 55.0, 55.0), month(4): (10, pytest.approx(10 / 3), 5.0)}


def test_retention_and_tenure(log):
    # The log ends on 28 April: customer 6 can't be judged yet. Customer 2 churns on day 7.
    assert _rows(kpis.cohort_retention(log)) == [(D(2020, 1, 1), 7, 2, 1), (D(2020, 1, 1), 30, 2, 1), (D(2020, 3, 1), 7, 1, 1), (D(2020, 3, 1), 30, 1, 1)]
    assert _rows(kpis.tenure_before_churn(log)) == [("basic monthly", 1, 70.0), ("trial", 1, 7.0)]


def test_churn_and_annual_plans(log):
    assert [tuple(r)[0] for r in subscriptions.churn_rate(log).collect()] == [2]
    assert [r.cus_cnt for r in subscriptions.annual_upgrades(log).collect()] == [1]
    assert [r.day_avg for r in subscriptions.days_to_annual(log).collect()] == [7]
    assert {r.plan_name: r.cus_cnt for r in subscriptions.plan_snapshot(log).collect()} == {"churn": 2, "pro annual": 1, "basic monthly": 1, "trial": 1}


def test_payroll_by_month_of_pickup(spark):
    rows = [(1, 7, TS(2021, 1, 31, 23, 59), 10.0, 5, None), (2, 7, None, 2.0, 5, None), (3, 7, TS(2021, 1, 2), None, 5, None), (4, 7, TS(2021, 1, 2), 50.0, 5, "Restaurant")]
    table = spark.createDataFrame(rows, "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, cancellation string")
    got = {r.pay_month: (r.delivery_cnt, r.no_distance_cnt, r.total_km, r.pay) for r in delivery.payroll(table, 0.5).collect()}
    assert got == {D(2021, 1, 1): (2, 1, 10.0, 5.0), None: (1, 0, 2.0, 1.0)}


def test_monthly_points_double_in_the_first_week_only(spark):
    menu = _table(spark, "menu", [(1, "sushi", 4), (2, "rice", 3), (3, "gift", None)])
    members = _table(spark, "members", [("m", D(2021, 1, 28)), ("m", D(2021, 2, 20))])
    rows = [("m", D(2021, 1, 27), 2), ("m", D(2021, 1, 28), 1), ("m", D(2021, 2, 3), 2), ("m", D(2021, 2, 4), 2), ("m", D(2021, 3, 1), 3), ("x", D(2021, 2, 1), 1)]
    got = {r.month.month: r.total_point for r in loyalty.member_monthly_points(_table(spark, "purchases", rows), members, menu).collect()}
    assert got == {1: 30 + 80, 2: 60 + 30, 3: None}
