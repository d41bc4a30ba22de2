"""Delivered revenue at fixed product prices, with extras fees and courier pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.delivery import delivered

# Price per product name; other products are unpriced.
PRICES = {"Meatlovers": 12, "Vegetarian": 10}
EXTRA_FEE = 1
PAY_PER_KM = 0.30


def _price(prices: dict[str, int]) -> Column:
    table = F.create_map(*[x for name, p in prices.items() for x in (F.lit(name), F.lit(p))])
    return F.try_element_at(table, F.col("pizza_name"))


def _delivered_products(lines: DataFrame, deliveries_df: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Delivered lines of known products, with the product's name."""
    done = lines.join(delivered(deliveries_df), "order_id", "left_semi")
    return done.join(pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id")


def revenue(
    lines: DataFrame, deliveries_df: DataFrame, pizza_recipes: DataFrame, prices: dict[str, int] = PRICES
) -> DataFrame:
    """``total_sales``: fixed prices summed over delivered lines of priced products."""
    rows = _delivered_products(lines, deliveries_df, pizza_recipes)
    return rows.agg(F.sum(_price(prices)).cast("bigint").alias("total_sales"))


def revenue_with_extras(
    lines: DataFrame,
    deliveries_df: DataFrame,
    pizza_recipes: DataFrame,
    prices: dict[str, int] = PRICES,
    fee: int = EXTRA_FEE,
) -> DataFrame:
    """Priced delivered lines earn price + fee per extras element; unpriced lines earn nothing."""
    rows = _delivered_products(lines, deliveries_df, pizza_recipes)
    earned = _price(prices) + F.lit(fee) * F.coalesce(F.array_size("extras"), F.lit(0))
    return rows.agg(F.sum(earned).cast("bigint").alias("total_sales"))


def net_revenue(
    lines: DataFrame,
    deliveries_df: DataFrame,
    pizza_recipes: DataFrame,
    prices: dict[str, int] = PRICES,
    per_km: float = PAY_PER_KM,
) -> DataFrame:
    """Sum over delivered orders of sales less ``distance * per_km``, paid once per order."""
    named = lines.join(pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id")
    sales = named.groupBy("order_id").agg(F.sum(_price(prices)).alias("sales"))
    done = deliveries_df.where(F.col("cancellation").isNull()).select("order_id", "distance")
    net = F.col("sales") - F.col("distance") * F.lit(per_km)
    return sales.join(done, "order_id").agg(F.sum(net).alias("total_revenue"))


def order_takings(
    lines: DataFrame, deliveries_df: DataFrame, pizza_recipes: DataFrame, prices: dict[str, int] = PRICES
) -> DataFrame:
    """``order_id, ordered_at, sales, cancelled, distance`` of every order in either input.

    ``sales`` counts all lines, delivered or not; unpriced lines and unknown pizzas add 0. ``cancelled`` is NULL
    without a delivery row. Rows of several loads add up with ``merged_takings``.
    """
    named = lines.join(pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id", "left")
    ordered = named.select(
        "order_id", F.col("order_time").alias("ordered_at"), F.coalesce(_price(prices), F.lit(0)).cast("bigint").alias("sales")
    )
    sent = deliveries_df.select("order_id", F.col("cancellation").isNotNull().alias("cancelled"), "distance")
    return merged_takings(ordered.unionByName(sent, allowMissingColumns=True))


def merged_takings(takings: DataFrame) -> DataFrame:
    """One row per order: earliest time, summed sales, and the delivery row, whose copies are equal."""
    return takings.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        F.max("cancelled").alias("cancelled"), F.max("distance").alias("distance"),
    )


def daily_figures(takings: DataFrame, per_km: float = PAY_PER_KM) -> DataFrame:
    """Orders, takings and runner pay per day of order, from one row per order. Nothing is rounded."""
    done = ~F.col("cancelled")
    total = lambda value, zero: F.coalesce(F.sum(F.when(done, value)), F.lit(zero))
    days = takings.where("ordered_at is not null").groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("order_cnt"), F.count_if(done).alias("delivered_cnt"), F.count_if("cancelled").alias("cancelled_cnt"),
        total(F.col("sales"), 0).alias("sales"), total(F.col("distance") * F.lit(per_km), 0.0).alias("runner_pay"),
    )
    return days.withColumn("left_over", F.col("sales") - F.col("runner_pay"))
