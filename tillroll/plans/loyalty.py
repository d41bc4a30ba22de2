"""Restaurant loyalty analyses over purchases, members and the menu.

Purchases are a bag: identical rows are separate dishes, so nothing here
de-duplicates facts. Most analyses first reduce purchases to one row per
customer, day and product with a count (an aggregate with a map-side partial
step). A customer who buys far more than others then shrinks to at most
days x products rows before any join, window or shuffle sees them. Where the
output repeats one row per purchase, the count is expanded back at the end.

A customer's join date is their earliest non-NULL ``members.join_date``;
customers without one are not members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import frequent_items, keep_global_max, keep_group_max

# Points per currency unit and the dish that earns double.
POINT_RATE = 10
BONUS_DISH = "sushi"
BONUS_FACTOR = 2
# Double points on every dish for the first week after joining, until the cutoff.
PROMO_DAYS = 7
PROMO_CUTOFF = dt.date(2021, 1, 31)


def join_dates(members: DataFrame) -> DataFrame:
    """One row per member: ``customer_id``, ``join_date`` (earliest non-NULL)."""
    return (
        members.where(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def daily_items(purchases: DataFrame) -> DataFrame:
    """Purchases of known customers as ``customer_id, order_date, product_id, cnt``."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _priced(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Inner join with the menu: products missing from it drop out."""
    return items.join(menu.select("product_id", "product_name", "price"), "product_id")


def _repeat(cnt: Column) -> Column:
    """Expands a count back to that many rows when passed to ``explode``."""
    return F.array_repeat(F.lit(1), cnt.cast("int"))


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """``customer_id, total_spend``: menu price summed over each purchase row."""
    return (
        _priced(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spend"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """``customer_id, cnt_visit``: distinct non-NULL purchase days per customer."""
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("cnt_visit"))
    )


def _edge_day(items: DataFrame, latest: bool) -> DataFrame:
    """Rows of ``items`` on each customer's earliest (or latest) non-NULL day."""
    dated = items.where(F.col("order_date").isNotNull())
    w = Window.partitionBy("customer_id")
    edge = (F.max if latest else F.min)("order_date").over(w)
    return dated.withColumn("_edge", edge).where(F.col("order_date") == F.col("_edge")).drop("_edge")


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """``customer_id, product_name``: distinct known dishes bought on the first day."""
    days = daily_items(purchases).select("customer_id", "order_date", "product_id")
    first = _edge_day(days, latest=False)
    return _priced(first, menu).select("customer_id", "product_name").distinct()


def best_seller(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """``product_id, product_name, cnt_ord``: the most bought product(s), ties kept."""
    counts = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("cnt_ord"))
    )
    top = keep_global_max(counts, "cnt_ord")
    return top.join(menu.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "cnt_ord"
    )


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """``customer_id, product_id, product_name, cnt_ord``: each customer's top dish(es)."""
    known = purchases.where(F.col("customer_id").isNotNull()).join(menu.select("product_id", "product_name"), "product_id")
    counts = known.groupBy("customer_id", "product_id", "product_name").agg(F.count(F.lit(1)).alias("cnt_ord"))
    return keep_group_max(counts, ["customer_id"], "cnt_ord").select(
        "customer_id", "product_id", "product_name", "cnt_ord"
    )


def _around_join(purchases: DataFrame, members: DataFrame, after: bool, inclusive: bool = False) -> DataFrame:
    """Member purchases after (or before) the join date, on the nearest such day,
    one row per purchase row of a known dish. ``inclusive`` counts the join day
    itself on the "after" side."""
    items = daily_items(purchases).join(join_dates(members), "customer_id")
    d, j = F.col("order_date"), F.col("join_date")
    side = ((d >= j) if inclusive else (d > j)) if after else (d < j)
    nearest = _edge_day(items.where(side), latest=not after)
    return nearest


def first_after_join(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, inclusive: bool = False
) -> DataFrame:
    """``customer_id, product_name``: dishes of the first day strictly after joining.

    With ``inclusive`` the join day itself counts, as it does for the member flag.
    """
    rows = _priced(_around_join(purchases, members, after=True, inclusive=inclusive), menu)
    return rows.select("customer_id", "product_name", F.explode(_repeat(F.col("cnt")))).drop("col")


def last_before_join(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """``customer_id, product_name``: dishes of the last day strictly before joining."""
    rows = _priced(_around_join(purchases, members, after=False), menu)
    return rows.select("customer_id", "product_name", F.explode(_repeat(F.col("cnt")))).drop("col")


def pre_join_totals(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """``customer_id, total_item, total_spend`` of known dishes bought before joining."""
    items = daily_items(purchases).join(join_dates(members), "customer_id")
    before = _priced(items.where(F.col("order_date") < F.col("join_date")), menu)
    return before.groupBy("customer_id").agg(
        F.sum("cnt").cast("bigint").alias("total_item"),
        F.sum(F.col("price") * F.col("cnt")).cast("bigint").alias("total_spend"),
    )


def _dish_factor(bonus_dish: str, bonus_factor: int) -> Column:
    return F.when(F.col("product_name") == bonus_dish, F.lit(bonus_factor)).otherwise(F.lit(1))


def points(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = POINT_RATE,
    bonus_dish: str = BONUS_DISH,
    bonus_factor: int = BONUS_FACTOR,
) -> DataFrame:
    """``customer_id, total_point``: price x rate per purchase, bonus dish multiplied."""
    rows = _priced(purchases.where(F.col("customer_id").isNotNull()), menu)
    pts = F.col("price") * F.lit(rate) * _dish_factor(bonus_dish, bonus_factor)
    return rows.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("total_point"))


def promo_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = POINT_RATE,
    bonus_dish: str = BONUS_DISH,
    bonus_factor: int = BONUS_FACTOR,
    promo_days: int = PROMO_DAYS,
    cutoff: dt.date = PROMO_CUTOFF,
) -> DataFrame:
    """``customer_id, total_point`` for members with a double-points first week.

    Purchases before joining always count; from the join date on, only up to
    ``cutoff``. Days 0 to ``promo_days - 1`` after joining earn double on every
    dish; other days double only the bonus dish. Factors never stack.
    """
    d, j = F.col("order_date"), F.col("join_date")
    earned = _promo_earnings(purchases, members, menu, rate, bonus_dish, bonus_factor, promo_days)
    counted = earned.where((d < j) | ((d >= j) & (d <= F.lit(cutoff))))
    return counted.groupBy("customer_id").agg(F.sum("points").cast("bigint").alias("total_point"))


def _promo_earnings(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, rate: int, bonus_dish: str, bonus_factor: int, promo_days: int
) -> DataFrame:
    """``customer_id, join_date, order_date, points`` of members' purchases per day and dish."""
    items = _priced(daily_items(purchases).join(join_dates(members), "customer_id"), menu)
    d, j = F.col("order_date"), F.col("join_date")
    in_promo = (d >= j) & (d <= F.date_add(j, promo_days - 1))
    factor = F.when(in_promo, F.lit(bonus_factor)).otherwise(_dish_factor(bonus_dish, bonus_factor))
    return items.select("customer_id", "join_date", "order_date", (F.col("price") * F.lit(rate) * factor * F.col("cnt")).alias("points"))


def member_monthly_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = POINT_RATE,
    bonus_dish: str = BONUS_DISH,
    bonus_factor: int = BONUS_FACTOR,
    promo_days: int = PROMO_DAYS,
) -> DataFrame:
    """``customer_id, month, total_point``: members' points per calendar month, with the double-points first week."""
    earned = _promo_earnings(purchases, members, menu, rate, bonus_dish, bonus_factor, promo_days).where(F.col("order_date").isNotNull())
    return earned.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("points").cast("bigint").alias("total_point")
    )


def dish_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """``product_a, product_b, name_a, name_b, visit_cnt, lift`` of every two dishes bought on one visit.

    ``lift`` says how much more often than by chance. Visits are first reduced to their distinct dishes, and equal
    visits to one row with a count; only those few baskets are taken apart into pairs.
    """
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).join(
        menu.select("product_id"), "product_id", "left_semi"
    )
    visits = known.groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("dishes"))
    baskets = visits.groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
    both = F.flatten(F.transform("dishes", lambda a: F.transform(
        F.filter("dishes", lambda b: b >= a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
    )))
    # A dish paired with itself counts the visits that have it.
    counts = baskets.select("n", F.inline(both)).groupBy("product_a", "product_b").agg(F.sum("n").alias("visit_cnt"))
    alone = F.col("product_a") == F.col("product_b")
    visits_with = lambda side: F.max(F.when(alone, F.col("visit_cnt"))).over(Window.partitionBy(side))
    pairs = counts.select("*", visits_with("product_a").alias("with_a"), visits_with("product_b").alias("with_b")).where(~alone)
    all_visits = baskets.agg(F.sum("n").cast("double")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(menu.select(F.col("product_id").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}")), f"product_{side}")
    lift = F.col("visit_cnt") * all_visits / (F.col("with_a").cast("double") * F.col("with_b"))
    return pairs.select("product_a", "product_b", "name_a", "name_b", "visit_cnt", lift.alias("lift"))


def winback_list(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Customers who have stayed away longer than ever before.

    Columns ``customer_id, visit_cnt, last_visit, longest_gap, days_away, total_spend``, for customers with two
    visits or more. Days away count up to the latest purchase of anybody.
    """
    today = purchases.agg(F.max("order_date")).scalar()
    days = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    habits = days.select("customer_id", "order_date", gap.alias("gap")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_cnt"), F.max("order_date").alias("last_visit"), F.max("gap").alias("longest_gap")
    )
    away = habits.withColumn("days_away", F.datediff(today, "last_visit")).where("days_away > longest_gap")
    return away.join(total_spend(purchases, menu), "customer_id", "left")


def member_ranking(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase of a known dish with its member flag and member visit rank.

    Columns ``customer_id, order_date, product_name, price, member, ranking``.
    ``member`` is 'Y' on or after the join date, else 'N'; ``ranking`` is the
    dense rank of the day among the customer's 'Y' days, NULL for 'N' rows.
    The rank is computed on distinct customer-days with a known dish, then joined back on
    ``(customer_id, order_date)``; that key spreads a heavy customer over their
    days instead of one task.
    """
    days = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .join(menu.select("product_id"), "product_id", "left_semi")
        .select("customer_id", "order_date")
        .distinct()
        .join(join_dates(members), "customer_id")
        .where(F.col("order_date") >= F.col("join_date"))
    )
    ranked = days.select(
        "customer_id",
        "order_date",
        F.lit("Y").alias("member"),
        F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date")).alias("ranking"),
    )
    rows = purchases.where(F.col("customer_id").isNotNull()).join(
        menu.select("product_id", "product_name", "price"), "product_id"
    )
    return rows.join(ranked, ["customer_id", "order_date"], "left").select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.coalesce(F.col("member"), F.lit("N")).alias("member"),
        F.col("ranking").cast("int").alias("ranking"),
    )


def top_products(purchases: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``product_id, est_cnt`` for every product that holds about ``support`` of purchases or more.

    Counts come from a frequent-items sketch, so the shuffle carries one small
    sketch per partition however many products exist. Every product with a
    ``support`` share is found, none below ``support - error`` is returned, and
    each estimate is at most ``error`` of all purchases high.
    """
    found = frequent_items(purchases.where(F.col("product_id").isNotNull()), "product_id", support, error)
    return found.select(F.col("item").cast("int").alias("product_id"), F.col("est_cnt").cast("bigint"))
