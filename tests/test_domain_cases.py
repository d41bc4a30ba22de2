"""Hand-made tables with answers worked out by hand, one test per tricky rule.

All ids, names, dates and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import allocations, billing, delivery, ledger, loyalty, pricing, subscriptions

D = dt.date
TS = dt.datetime


@pytest.fixture
def menu(spark):
    return spark.createDataFrame(
        [(11, "sushi", 8), (12, "gyoza", 5), (13, "mochi", 9), (14, "special", None)],
        "product_id int, product_name string, price int",
    )


@pytest.fixture
def purchases(spark):
    rows = [
        ("K1", D(2021, 1, 4), 13), ("K1", D(2021, 1, 4), 11),  # two items on the first day
        ("K1", D(2021, 1, 12), 13),  # on the join date
        ("K1", D(2021, 1, 16), 12), ("K1", D(2021, 1, 16), 12),  # identical rows, both count
        ("K1", D(2021, 1, 18), 11),  # day 6 after joining: promo
        ("K1", D(2021, 1, 19), 13),  # day 7: no promo
        ("K2", D(2021, 1, 3), 12), ("K2", D(2021, 1, 5), 13), ("K2", D(2021, 1, 8), 11),  # three-way favourite
        ("K3", D(2021, 1, 9), 12), ("K3", D(2021, 1, 9), 99), ("K3", D(2021, 1, 10), 14),  # never joins
        (None, D(2021, 1, 2), 11),  # walk-in sale
        ("K4", D(2021, 1, 22), 13), ("K4", D(2021, 2, 10), 13),  # joins after the cutoff
    ]
    return spark.createDataFrame(rows, "customer_id string, order_date date, product_id int")


@pytest.fixture
def members(spark):
    return spark.createDataFrame(
        [("K1", D(2021, 1, 12)), ("K1", D(2021, 1, 15)), ("K1", None), ("K2", D(2021, 1, 5)), ("K4", D(2021, 2, 6))],
        "customer_id string, join_date date",
    )


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_items_and_favourites(purchases, menu):
    assert _rows(loyalty.first_items(purchases, menu), "customer_id", "product_name") == [
        ("K1", "mochi"), ("K1", "sushi"), ("K2", "gyoza"), ("K3", "gyoza"), ("K4", "mochi")
    ]
    fav = _rows(loyalty.favourite_items(purchases, menu), "customer_id", "product_name", "cnt_ord")
    assert [r for r in fav if r[0] == "K2"] == [("K2", "gyoza", 1), ("K2", "mochi", 1), ("K2", "sushi", 1)]
    assert [r for r in fav if r[0] == "K1"] == [("K1", "mochi", 3)]
    # K1: mochi 3 x 9, gyoza 2 x 5, sushi 2 x 8
    assert dict(_rows(loyalty.total_spend(purchases, menu), "customer_id", "total_spend"))["K1"] == 53


def test_join_day_is_skipped_after_join_and_repeats_kept(purchases, members, menu):
    after = _rows(loyalty.first_after_join(purchases, members, menu), "customer_id", "product_name")
    assert after == [("K1", "gyoza"), ("K1", "gyoza"), ("K2", "sushi"), ("K4", "mochi")]
    before = _rows(loyalty.last_before_join(purchases, members, menu), "customer_id", "product_name")
    assert before == [("K1", "mochi"), ("K1", "sushi"), ("K2", "gyoza"), ("K4", "mochi")]


def test_member_flag_and_ranking(purchases, members, menu):
    got = _rows(loyalty.member_ranking(purchases, members, menu), "customer_id", "order_date", "member", "ranking")
    own = [r for r in got if r[0] == "K1"]
    assert own[0][2:] == ("N", None) and own[2][2:] == ("Y", 1)  # join date itself is a member day
    assert [r[3] for r in own if r[1] == D(2021, 1, 16)] == [2, 2]
    assert all(r[2:] == ("N", None) for r in got if r[0] == "K3")


def test_points_skip_unpriced_and_promo_window(purchases, members, menu):
    pts = dict(_rows(loyalty.points(purchases, menu), "customer_id", "total_point"))
    assert pts["K3"] == 50  # gyoza only; the unpriced dish adds nothing, the unknown one is ignored
    promo = dict(_rows(loyalty.promo_points(purchases, members, menu), "customer_id", "total_point"))
    # K1: before joining mochi 90 + sushi 160; days 0-6 all doubled: 180 + 200 + 160; day 7 mochi 90
    assert promo["K1"] == 90 + 160 + 180 + 200 + 160 + 90
    # K4 joins after the cutoff: only purchases before joining count
    assert promo["K4"] == 90


def test_success_rate_truncates_like_integer_division(spark):
    runs = spark.createDataFrame(
        [(1, 7, None), (2, 7, "Customer Cancellation"), (3, 7, None)],
        "order_id long, runner_id long, cancellation string",
    )
    assert delivery.success_rate(runs).first().successful_delivery_pct == 67


def test_deliveries_quarantine_unreadable_values(spark):
    raw = spark.createDataFrame(
        [(1, 1, "2021-01-01 10:00:00", "10km", "unknown", ""), (1, 1, "2021-01-01 10:00:00", "10km", "unknown", ""),
         (2, 1, "null", "abc", "0", "Restaurant Cancellation")],
        "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string",
    )
    out, bad = delivery.deliveries(raw)
    assert out.count() == 2
    assert _rows(bad, "order_id", "column_name", "raw_value") == [(1, "duration", "unknown"), (2, "distance", "abc")]
    speeds = dict(_rows(delivery.delivery_speed(out.where("order_id = 2 OR cancellation IS NULL")), "order_id", "avg_speed"))
    assert speeds == {1: None}


def test_lines_law_and_recipe_error(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, "2, 2", "null", TS(2021, 1, 1)), (1, 1, 1, "2, 2", "null", TS(2021, 1, 1)), (2, 1, 1, "1,,3", None, TS(2021, 1, 1))],
        "order_id long, customer_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
    )
    lines, bad = delivery.order_lines(raw)
    assert lines.count() + bad.count() == 3 and bad.first().reason == "exclusions"
    recipes = spark.createDataFrame([(5, "Odd", "1, x")], "pizza_id int, pizza_name string, toppings string")
    with pytest.raises(Exception, match="pizza_id 5"):
        delivery.recipe_items(recipes).collect()


@pytest.fixture
def catalogue(spark):
    recipes = spark.createDataFrame(
        [(1, "Campagna", "1, 2, 3"), (2, "Orto", "3,4"), (3, "Secret", None)],
        "pizza_id int, pizza_name string, toppings string",
    )
    toppings = spark.createDataFrame(
        [(1, "fennel"), (2, "Gouda"), (3, "Leeks"), (4, "rocket"), (5, "Dates")],
        "topping_id int, topping_name string",
    )
    return recipes, toppings


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, 1, p, ex, xt, TS(2021, 1, 1)) for i, (p, ex, xt) in enumerate(rows)],
        "order_id long, customer_id long, pizza_id int, exclusions array<int>, extras array<int>, order_time timestamp_ntz",
    )


@pytest.fixture
def plans(spark):
    return spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("8.50")), (2, "pro monthly", Decimal("16.00")),
         (3, "pro annual", Decimal("150.00")), (4, "churn", None)],
        "plan_id int, plan_name string, price decimal(5,2)",
    )


def test_payments_credit_churn_and_same_day_changes(spark, plans):
    rows = [
        (1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 3, D(2020, 3, 1)),            # basic -> annual mid-cycle
        (2, 0, D(2020, 1, 1)), (2, 2, D(2020, 1, 8)), (2, 3, D(2020, 2, 8)),            # upgrade on a billing day
        (3, 0, D(2020, 1, 1)), (3, 1, D(2020, 1, 8)), (3, 4, D(2020, 2, 20)),           # churn mid-cycle
        (4, 0, D(2020, 1, 1)), (4, 1, D(2020, 1, 31)), (4, 2, D(2020, 1, 31)),          # two changes on one day
        (4, 4, D(2020, 4, 15)), (4, 4, D(2020, 4, 15)),                                 # repeated row
    ]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    pay = _rows(billing.year_payments(log), "customer_id", "payment_order", "payment_date", "amount", "plan_id")
    by = {c: [(p[2], p[3]) for p in pay if p[0] == c] for c in (1, 2, 3, 4)}
    assert by[1] == [(D(2020, 1, 8), Decimal("8.50")), (D(2020, 2, 8), Decimal("8.50")), (D(2020, 3, 1), Decimal("141.50"))]
    assert by[2] == [(D(2020, 1, 8), Decimal("16.00")), (D(2020, 2, 8), Decimal("150.00"))]
    assert by[3] == [(D(2020, 1, 8), Decimal("8.50")), (D(2020, 2, 8), Decimal("8.50"))]
    assert by[4] == [(D(2020, 1, 31), Decimal("16.00")), (D(2020, 2, 29), Decimal("16.00")), (D(2020, 3, 29), Decimal("16.00"))]


def test_downgrade_pairs_counted_without_pairs(spark, plans):
    rows = [(1, 2, D(2019, 5, 1)), (1, 2, D(2020, 2, 1)), (1, 1, D(2020, 3, 1)), (1, 1, D(2020, 6, 1)),
            (2, 1, D(2020, 3, 1)), (2, 2, D(2020, 3, 1))]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    assert subscriptions.downgrades(log).first().cus_cnt == 4


def test_balance_growth_counts_rise_from_zero_and_negative(spark):
    rows = [
        (1, D(2020, 1, 5), "deposit", 0), (1, D(2020, 2, 5), "deposit", 10),        # 0 -> 10 counts
        (2, D(2020, 1, 5), "deposit", 100), (2, D(2020, 2, 5), "deposit", 5),       # 100 -> 105 does not
        (3, D(2020, 1, 5), "purchase", 100), (3, D(2020, 2, 5), "deposit", 10),     # -100 -> -90 counts
    ]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int")
    assert ledger.balance_growth(ledger.closing_balances(txns)).first().pct_more_than_5 == 66.67


def test_balances_carry_idle_months_and_reach_last_month(spark):
    rows = [(1, D(2020, 2, 10), "deposit", 450), (1, D(2020, 4, 3), "purchase", 700), (1, D(2020, 5, 20), None, None)]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount int")
    got = _rows(ledger.closing_balances(txns), "end_of_mth", "closing_balance")
    assert got == [(D(2020, 2, 29), 450), (D(2020, 3, 31), 450), (D(2020, 4, 30), -250), (D(2020, 5, 31), -250)]


def test_avg_stay_merges_same_node_runs_and_drops_open(spark):
    rows = [(1, 1, "R", 5, D(2020, 1, 1), D(2020, 1, 10)), (1, 1, "R", 5, D(2020, 1, 11), D(2020, 1, 20)),
            (1, 1, "R", 2, D(2020, 1, 21), D(2020, 1, 30)), (1, 1, "R", 2, D(2020, 1, 31), D(9999, 12, 31)),
            (1, 1, "R", 2, D(2020, 1, 21), D(2020, 1, 30))]
    nodes = spark.createDataFrame(rows, "customer_id long, region_id int, region_name string, node_id int, start_date date, end_date date")
    assert allocations.avg_stay(nodes).first().days_avg == 15.0


def test_payment_options_anchor_and_credit_every_upgrade(spark, plans):
    rows = [(1, 0, D(2020, 1, 24)), (1, 1, D(2020, 1, 31)), (1, 2, D(2020, 4, 10))]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    anchored = _rows(billing.year_payments(log, anchored=True), "payment_date", "amount")
    assert [d for d, _ in anchored][:4] == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 10)]
    every = _rows(billing.year_payments(log, credited_upgrades=("pro monthly", "pro annual")), "payment_date", "amount")
    assert (D(2020, 4, 10), Decimal("7.50")) in every


def test_exact_success_rate_reading(spark):
    runs = spark.createDataFrame(
        [(1, 7, None), (2, 7, "Customer Cancellation"), (3, 7, None)],
        "order_id long, runner_id long, cancellation string",
    )
    assert delivery.success_rate(runs, exact=True).first().successful_delivery_pct == 66.67


def test_annual_buckets_are_right_closed(spark, plans):
    d0 = D(2020, 1, 1)
    rows = []
    for cid, days in enumerate([0, 30, 31, 60, 61], start=1):
        rows += [(cid, 0, d0), (cid, 3, d0 + dt.timedelta(days=days))]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    got = _rows(subscriptions.days_to_annual_buckets(log), "day_period", "cus_cnt", "day_avg")
    assert got == [("0-30 days", 2, 15), ("31-60 days", 2, 46), ("61-90 days", 1, 61)]


def test_plan_started_before_the_year_is_not_billed(spark, plans):
    rows = [(1, 0, D(2019, 12, 1)), (1, 1, D(2019, 12, 8)), (1, 2, D(2020, 3, 8))]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    pay = _rows(billing.year_payments(log), "payment_date", "plan_id")
    assert pay[0] == (D(2020, 3, 8), 2) and all(p[1] == 2 for p in pay)


def test_journey_for_a_sample_of_customers(spark, plans):
    rows = [(1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)), (2, 0, D(2020, 2, 1)), (3, 0, D(2020, 3, 1))]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    got = _rows(subscriptions.journey(log, customer_ids=[1, 3]), "customer_id", "plan_name", "date_diff")
    assert got == [(1, "churn", 7), (1, "trial", None), (3, "trial", None)]


@pytest.fixture
def deliveries(spark):
    rows = [
        (1, 7, TS(2021, 1, 1, 10, 20), 4.0, 10, None),
        (2, 7, TS(2021, 1, 1, 12, 5), 9999999999999.5, 20, None),
        (3, 7, None, None, None, "  Kitchen closed"),
        (4, 8, None, None, None, "KITCHEN fire"),
        (5, 8, None, None, None, "Customer\tleft"),
    ]
    return spark.createDataFrame(
        rows, "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, cancellation string"
    )


def test_pickup_counts_each_order_time_once(spark, deliveries):
    # Order 1 has two order times, 20 and 10 minutes before pickup, and two pizzas at the first one.
    rows = [(1, TS(2021, 1, 1, 10, 0)), (1, TS(2021, 1, 1, 10, 0)), (1, TS(2021, 1, 1, 10, 10)), (2, TS(2021, 1, 1, 12, 2))]
    lines = spark.createDataFrame(rows, "order_id long, order_time timestamp_ntz")
    assert delivery.avg_pickup(lines, deliveries).first().avg_pickup_time == (20 + 10 + 3) / 3


def test_long_distances_neither_fail_nor_lose_digits(spark, deliveries):
    lines = _lines(spark, [(1, None, None)] * 3).withColumn("order_id", F.col("order_id") + 1)
    assert delivery.avg_distance(lines, deliveries).first().avg_distance == (4.0 + 9999999999999.5) / 2


def test_revenue_counts_extras_in_either_sql_mode(spark, deliveries):
    recipes = spark.createDataFrame([(1, "Rossa", "1"), (2, "Orto", "2")], "pizza_id int, pizza_name string, toppings string")
    lines = _lines(spark, [(2, None, [1]), (1, None, None), (1, [1], [2, 2]), (1, None, None)])  # orders 0 to 3; 0 has no delivery, 3 was cancelled
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            got = pricing.revenue_with_extras(lines, deliveries, recipes, prices={"Rossa": 7}, fee=2).first().total_sales
            assert got == 7 + 7 + 2 * 2
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert pricing.revenue(lines, deliveries, recipes, prices={"Rossa": 7}).first().total_sales == 14
    near = deliveries.where("order_id = 1")
    assert pricing.net_revenue(lines, near, recipes, prices={"Rossa": 7}, per_km=0.5).first().total_revenue == 7 - 4 * 0.5


def test_cancellations_by_first_word(deliveries):
    got = _rows(delivery.cancellations(deliveries), "runner_id", "cancelled_by", "cancelled_cnt")
    assert got == [(7, "kitchen", 1), (8, "customer", 1), (8, "kitchen", 1)]


def test_order_sources_flag_each_system(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "order_id long")
    got = _rows(delivery.order_sources(ids(1, 1, 2), ids(2, 3), ids(3, 4)), "order_id", "in_orders", "in_deliveries", "in_ratings")
    assert got == [(1, True, False, False), (2, True, True, False), (3, False, True, True), (4, False, False, True)]


def test_parse_report_has_four_rows_for_an_empty_table(spark):
    raw = spark.createDataFrame([], "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string")
    got = _rows(delivery.parse_report(raw), "column_name", "missing_cnt", "ok_cnt", "bad_cnt")
    assert got == [(name, 0, 0, 0) for name in ("cancellation", "distance", "duration", "pickup_time")]


def test_revenue_growth_compares_with_the_previous_month_present(spark, plans):
    # One monthly payer at 8.50 in January and February, another at 16.00 from February on; both stop.
    rows = [(1, 1, D(2020, 1, 10)), (1, 4, D(2020, 3, 1)), (2, 2, D(2020, 2, 5)), (2, 4, D(2020, 2, 20))]
    log = subscriptions.change_log(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date"), plans)
    got = [tuple(r)[1:] for r in sorted(billing.revenue_growth(log).collect())]
    assert got[0][0] == Decimal("8.50") and got[1][0] == Decimal("24.50") and len(got) == 2
    assert float(got[1][-1]) == pytest.approx(188.24, abs=0.01)
