"""Delivery jobs over ``customer_orders``, ``runner_orders``, ``runner_rating``,
``runners``, ``pizza_recipes`` and ``pizza_toppings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.plans import delivery, ingredients, pricing
from tillroll.sources import SCHEMAS, append_changes, merge_by_key, read_appended, read_latest, read_table, write_table
from tillroll.sources.sinks import last_batch, new_location, read_routed, with_batch, write_routed

LINES_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("pizza_id", IntegerType()),
        StructField("exclusions", ArrayType(IntegerType())),
        StructField("extras", ArrayType(IntegerType())),
        StructField("order_time", TimestampNTZType()),
    ]
)
DELIVERIES_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("runner_id", LongType()),
        StructField("pickup_time", TimestampNTZType()),
        StructField("distance", DoubleType()),
        StructField("duration", IntegerType()),
        StructField("cancellation", StringType()),
    ]
)
TAKINGS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("ordered_at", TimestampNTZType()),
        StructField("sales", LongType()),
        StructField("cancelled", BooleanType()),
        StructField("distance", DoubleType()),
    ]
)
DAYS_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("order_cnt", LongType()),
        StructField("delivered_cnt", LongType()),
        StructField("cancelled_cnt", LongType()),
        StructField("sales", LongType()),
        StructField("runner_pay", DoubleType()),
        StructField("left_over", DoubleType()),
    ]
)

# The product added to the catalogue by ``catalog_upsert_product``.
NEW_PRODUCT = (3, "Supreme", "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.order_lines(read_table(spark, data_dir, "customer_orders"))[0]


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.deliveries(read_table(spark, data_dir, "runner_orders"))[0]


def _valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.ratings(read_table(spark, data_dir, "runner_rating"))[0]


# ---------------------------------------------------------------- ingestion


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned lines table and its quarantine in one pass; returns the lines."""
    routed = delivery.route_order_lines(read_table(spark, data_dir, "customer_orders"))
    location = new_location(spark, "order_lines")
    write_routed(routed, location, delivery.ROUTE)
    return read_routed(spark, location, delivery.ROUTE, "lines", LINES_SCHEMA)


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed deliveries table and its quarantine in one pass; returns the deliveries."""
    routed = delivery.route_deliveries(read_table(spark, data_dir, "runner_orders"))
    location = new_location(spark, "deliveries")
    write_routed(routed, location, delivery.ROUTE)
    return read_routed(spark, location, delivery.ROUTE, "deliveries", DELIVERIES_SCHEMA)


def ingest_recipe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one row per recipe ingredient and returns it."""
    items = delivery.recipe_items(read_table(spark, data_dir, "pizza_recipes"))
    return write_table(items, new_location(spark, "recipe_items"))


def load_ratings(runner_rating: DataFrame, table: str) -> DataFrame:
    """Validate ratings, write the invalid ones to ``table/quarantine`` and merge
    the valid ones into the ratings table at ``table/ratings`` by ``rating_id``."""
    valid, quarantine = delivery.ratings(runner_rating)
    write_table(quarantine, f"{table}/quarantine")
    return merge_by_key(valid, f"{table}/ratings", ["rating_id"])


def ingest_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Validates ratings and upserts the valid ones by rating id into ``table``, a new one by default."""
    return load_ratings(read_table(spark, data_dir, "runner_rating"), table or new_location(spark, "ratings"))


def upsert_product(
    spark: SparkSession, catalog: str, pizza_id: int, pizza_name: str, toppings: str
) -> DataFrame:
    """Add or replace one product of the catalogue table at ``catalog`` by ``pizza_id``."""
    row = spark.createDataFrame([(pizza_id, pizza_name, toppings)], SCHEMAS["pizza_recipes"])
    return merge_by_key(row, catalog, ["pizza_id"])


def catalog_upsert_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the recipes into a catalogue table, upserts the new product, returns the catalogue."""
    catalog = new_location(spark, "catalog")
    merge_by_key(read_table(spark, data_dir, "pizza_recipes"), catalog, ["pizza_id"])
    return upsert_product(spark, catalog, *NEW_PRODUCT)


# ---------------------------------------------------------------- quality


def quality_delivery_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, readable and unreadable values per raw courier column."""
    return delivery.parse_report(read_table(spark, data_dir, "runner_orders"))


def quality_order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order known to any system, with a flag for each of orders, courier records and ratings."""
    return delivery.order_sources(*[read_table(spark, data_dir, n) for n in ("customer_orders", "runner_orders", "runner_rating")])


def delivery_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders per runner by who cancelled, the first word of the cancellation text."""
    return delivery.cancellations(_deliveries(spark, data_dir))


def ingredients_topping_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers take one topping in place of another, over all ordered pizzas."""
    return ingredients.topping_swaps(_lines(spark, data_dir), read_table(spark, data_dir, "pizza_toppings"))


def quality_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose ids do not resolve, per reference between delivery tables."""
    names = ["customer_orders", "runner_orders", "runner_rating", "pizza_recipes", "runners"]
    return delivery.orphan_report(*[read_table(spark, data_dir, n) for n in names])


# ---------------------------------------------------------------- orders


def orders_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered, cancelled orders included; identical lines count separately."""
    return delivery.item_count(_lines(spark, data_dir))


def orders_unique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders among the cleaned lines."""
    return delivery.unique_order_count(_lines(spark, data_dir))


def orders_delivered_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered (not cancelled) orders per runner."""
    return delivery.delivered_by_runner(_deliveries(spark, data_dir))


def orders_delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per known product."""
    return delivery.delivered_by_product(
        _lines(spark, data_dir), _deliveries(spark, data_dir), read_table(spark, data_dir, "pizza_recipes")
    )


def orders_customer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per customer for Meatlovers and Vegetarian, cancelled orders included."""
    return delivery.customer_product_mix(_lines(spark, data_dir), read_table(spark, data_dir, "pizza_recipes"))


def orders_largest_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most pizzas in a single delivered order."""
    return delivery.largest_basket(_lines(spark, data_dir), _deliveries(spark, data_dir))


def orders_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per customer with at least one modifier and with none."""
    return delivery.changed_items(_lines(spark, data_dir), _deliveries(spark, data_dir))


def orders_both_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas that had both exclusions and extras."""
    return delivery.both_modifiers(_lines(spark, data_dir), _deliveries(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per hour of the day."""
    return delivery.by_hour(_lines(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per weekday name."""
    return delivery.by_weekday(_lines(spark, data_dir))


# ---------------------------------------------------------------- couriers


def delivery_weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner sign-ups per seven-day block counted from 1 January 2021."""
    return delivery.weekly_signups(read_table(spark, data_dir, "runners"))


def delivery_avg_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minute field of the order-to-pickup time over all picked-up orders."""
    return delivery.avg_pickup(_lines(spark, data_dir), _deliveries(spark, data_dir))


def delivery_avg_pickup_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickup minute field per runner, the per-runner reading of the pickup question."""
    return delivery.avg_pickup(_lines(spark, data_dir), _deliveries(spark, data_dir), by_runner=True)


def delivery_avg_wait_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole minutes from order to pickup per runner; a 75-minute wait counts as 75."""
    return delivery.avg_pickup(_lines(spark, data_dir), _deliveries(spark, data_dir), by_runner=True, elapsed=True)


def delivery_prep_by_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order-to-pickup minute field by pizzas per order."""
    return delivery.prep_by_basket(_lines(spark, data_dir), _deliveries(spark, data_dir))


def delivery_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery distance over each customer's distinct orders."""
    return delivery.avg_distance(_lines(spark, data_dir), _deliveries(spark, data_dir))


def delivery_duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest delivery duration in minutes."""
    return delivery.duration_spread(_deliveries(spark, data_dir))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed in km/h of every delivered order."""
    return delivery.delivery_speed(_deliveries(spark, data_dir))


def delivery_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most deliveries under way at one moment of each day, and when."""
    return delivery.peak_load(_deliveries(spark, data_dir))


def runner_payroll_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the table of runners' pay per month at ``table``, a new one by default, and returns it."""
    return write_table(delivery.payroll(_deliveries(spark, data_dir), pricing.PAY_PER_KM), table or new_location(spark, "payroll"))


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner, 100 minus the truncated percentage of cancelled orders."""
    return delivery.success_rate(_deliveries(spark, data_dir))


def delivery_success_rate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each runner's orders delivered, as a percentage with two decimals."""
    return delivery.success_rate(_deliveries(spark, data_dir), exact=True)


def ratings_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rated-order report table and returns it."""
    report = delivery.delivery_report(
        _lines(spark, data_dir), _deliveries(spark, data_dir), read_table(spark, data_dir, "runner_rating")
    )
    return write_table(report, new_location(spark, "delivery_report"))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner: delivered and cancelled counts, mean speed and mean latest rating."""
    return delivery.runner_scorecard(
        read_table(spark, data_dir, "runners"), _deliveries(spark, data_dir), read_table(spark, data_dir, "runner_rating")
    )


# ---------------------------------------------------------------- ingredients and pricing


def ingredients_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipe's ingredient names in byte order, as one text."""
    return ingredients.standard_recipes(
        read_table(spark, data_dir, "pizza_recipes"), read_table(spark, data_dir, "pizza_toppings")
    )


def ingredients_top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most often added extra topping(s), ties kept."""
    return ingredients.top_modifier(_lines(spark, data_dir), read_table(spark, data_dir, "pizza_toppings"), "extras")


def ingredients_top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most often excluded topping(s), ties kept."""
    return ingredients.top_modifier(
        _lines(spark, data_dir), read_table(spark, data_dir, "pizza_toppings"), "exclusions"
    )


def ingredients_item_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable label naming each ordered pizza's exclusions and extras."""
    return ingredients.item_labels(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "pizza_recipes"),
        read_table(spark, data_dir, "pizza_toppings"),
    )


def ingredients_item_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient list per ordered pizza, doubled ingredients marked 2x, sorted ignoring case."""
    return ingredients.item_ingredients(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "pizza_recipes"),
        read_table(spark, data_dir, "pizza_toppings"),
    )


def ingredients_total_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity of each ingredient over delivered pizzas: recipe minus exclusions plus extras."""
    return ingredients.total_usage(
        _lines(spark, data_dir),
        _deliveries(spark, data_dir),
        read_table(spark, data_dir, "pizza_recipes"),
        read_table(spark, data_dir, "pizza_toppings"),
    )


def pricing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue from delivered pizzas at fixed product prices."""
    return pricing.revenue(
        _lines(spark, data_dir), _deliveries(spark, data_dir), read_table(spark, data_dir, "pizza_recipes")
    )


def pricing_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue plus a fee per extra topping."""
    return pricing.revenue_with_extras(
        _lines(spark, data_dir), _deliveries(spark, data_dir), read_table(spark, data_dir, "pizza_recipes")
    )


def pricing_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue less courier pay per kilometre, paid once per order."""
    return pricing.net_revenue(
        _lines(spark, data_dir), _deliveries(spark, data_dir), read_table(spark, data_dir, "pizza_recipes")
    )


def delivery_daily_close(spark: SparkSession, data_dir: str, table: str | None = None, load: int = 0) -> DataFrame:
    """Takes the orders and courier records of one load into the table of daily figures and returns that table.

    A later load may hold lines or courier records for orders of any day. It gets a ``load`` number of its own;
    the same number again replaces that load, so a repeated load changes nothing. Loads may come in any order.
    ``table`` keeps what each load told about each order, and the days: a load writes only days whose orders it
    touches. Finding them reads one short row per order and load, not the raw lines.
    """
    table = table or new_location(spark, "daily-close")
    orders, days = f"{table}/orders", f"{table}/days"
    recipes = read_table(spark, data_dir, "pizza_recipes")
    append_changes(pricing.order_takings(_lines(spark, data_dir), _deliveries(spark, data_dir), recipes), orders, load)
    told = read_appended(spark, orders, with_batch(TAKINGS_SCHEMA))
    touched = told.join(told.where(F.col("_batch") == load).select("order_id"), "order_id", "left_semi")
    touched_days = touched.where("ordered_at is not null").select(F.to_date("ordered_at").alias("day")).distinct()
    figures = pricing.daily_figures(pricing.merged_takings(told))
    # A day that lost its only order to an earlier one stays as a row of zeros, which readers skip.
    append_changes(touched_days.join(figures, "day", "left").fillna(0), days, last_batch(spark, days) + 1)
    return read_latest(spark, days, ["day"], DAYS_SCHEMA).where("order_cnt > 0")


# ---------------------------------------------------------------- DuckDB statements


def _ws(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_ws(c)} IN ('', 'null'))"


def _list_ok(c: str) -> str:
    elem = _ws("x")
    return (
        f"({_missing(c)} OR list_bool_and(list_transform(string_split({c}, ','), "
        f"lambda x: regexp_full_match({elem}, '[+-]?[0-9]+') AND TRY_CAST({elem} AS INTEGER) IS NOT NULL)))"
    )


def _list(c: str) -> str:
    return (
        f"CASE WHEN NOT {_missing(c)} THEN list_transform(string_split({c}, ','), "
        f"lambda x: CAST({_ws('x')} AS INTEGER)) END"
    )


_DIST = r"regexp_replace(regexp_replace(distance, '\s', '', 'g'), 'km$', '')"
_DIGITS = "regexp_replace(duration, '[^0-9]', '', 'g')"
_PICKUP_OK = f"regexp_full_match({_ws('pickup_time')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
_DIST_OK = f"regexp_full_match({_DIST}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"

LINES_CTE = f"""
lines AS (
  SELECT order_id, customer_id, pizza_id, {_list('exclusions')} AS exclusions,
         {_list('extras')} AS extras, order_time
  FROM customer_orders WHERE {_list_ok('exclusions')} AND {_list_ok('extras')})"""

DELIVERIES_CTE = f"""
ro AS (SELECT DISTINCT ON (order_id) * FROM runner_orders),
deliveries AS (
  SELECT order_id, runner_id,
    CASE WHEN NOT {_missing('pickup_time')} AND {_PICKUP_OK}
         THEN TRY_CAST({_ws('pickup_time')} AS TIMESTAMP) END AS pickup_time,
    CASE WHEN NOT {_missing('distance')} AND {_DIST_OK} THEN TRY_CAST({_DIST} AS DOUBLE) END AS distance,
    CASE WHEN NOT {_missing('duration')} AND {_DIGITS} <> '' THEN TRY_CAST({_DIGITS} AS INTEGER) END AS duration,
    CASE WHEN NOT {_missing('cancellation')} THEN cancellation END AS cancellation
  FROM ro),
done AS (SELECT order_id FROM deliveries WHERE cancellation IS NULL)"""

RATINGS_CTE = f"""
vr AS (
  SELECT rating_id, order_id, rating,
         CASE WHEN {_ws('review')} <> '' THEN {_ws('review')} END AS review, rating_time
  FROM runner_rating
  WHERE rating BETWEEN 1 AND 5 AND (review IS NULL OR length({_ws('review')}) <= 100)),
lr AS (
  SELECT order_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rating_time DESC, rating_id DESC) AS rn
    FROM runner_rating WHERE rating BETWEEN 1 AND 5) WHERE rn = 1)"""

HEADS_CTE = """
heads AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
                 COUNT(*) AS pizza_cnt FROM lines GROUP BY order_id)"""

RECIPE_ITEMS_CTE = """
recipe_items AS (
  SELECT pizza_id, CAST(trim(t) AS INTEGER) AS topping_id
  FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS t FROM pizza_recipes
        WHERE toppings IS NOT NULL AND trim(toppings) <> ''))"""

INGEST_ORDER_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

INGEST_DELIVERIES_SQL = f"WITH {DELIVERIES_CTE} SELECT * FROM deliveries"

INGEST_RECIPE_ITEMS_SQL = f"WITH {RECIPE_ITEMS_CTE} SELECT pizza_id, topping_id AS toppings FROM recipe_items"

INGEST_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM vr"

CATALOG_UPSERT_PRODUCT_SQL = """
SELECT pizza_id, pizza_name, toppings FROM pizza_recipes WHERE pizza_id <> 3
UNION ALL SELECT 3, 'Supreme', '1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12'
"""

QUALITY_DELIVERY_PARSE_SQL = f"""
WITH ro AS (SELECT DISTINCT ON (order_id) * FROM runner_orders)
SELECT 'pickup_time' AS column_name, COUNT(*) FILTER ({_missing('pickup_time')}) AS missing_cnt,
       COUNT(*) FILTER (NOT {_missing('pickup_time')} AND {_PICKUP_OK}
                        AND TRY_CAST({_ws('pickup_time')} AS TIMESTAMP) IS NOT NULL) AS ok_cnt,
       COUNT(*) FILTER (NOT {_missing('pickup_time')} AND NOT ({_PICKUP_OK}
                        AND TRY_CAST({_ws('pickup_time')} AS TIMESTAMP) IS NOT NULL)) AS bad_cnt
FROM ro
UNION ALL
SELECT 'distance', COUNT(*) FILTER ({_missing('distance')}),
       COUNT(*) FILTER (NOT {_missing('distance')} AND {_DIST_OK}),
       COUNT(*) FILTER (NOT {_missing('distance')} AND NOT {_DIST_OK}) FROM ro
UNION ALL
SELECT 'duration', COUNT(*) FILTER ({_missing('duration')}),
       COUNT(*) FILTER (NOT {_missing('duration')} AND TRY_CAST({_DIGITS} AS INTEGER) IS NOT NULL),
       COUNT(*) FILTER (NOT {_missing('duration')} AND TRY_CAST({_DIGITS} AS INTEGER) IS NULL) FROM ro
UNION ALL
SELECT 'cancellation', COUNT(*) FILTER ({_missing('cancellation')}),
       COUNT(*) FILTER (NOT {_missing('cancellation')}), 0 FROM ro
"""

QUALITY_ORPHAN_REFERENCES_SQL = """
SELECT 'order_pizza' AS check_name, COUNT(*) AS orphan_cnt FROM customer_orders
WHERE pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes)
UNION ALL
SELECT 'order_delivery', COUNT(*) FROM (SELECT DISTINCT order_id FROM customer_orders) o
WHERE NOT EXISTS (SELECT 1 FROM runner_orders r WHERE r.order_id = o.order_id)
UNION ALL
SELECT 'delivery_runner', COUNT(*) FROM (SELECT DISTINCT ON (order_id) * FROM runner_orders) r
WHERE NOT EXISTS (SELECT 1 FROM runners x WHERE x.runner_id = r.runner_id)
UNION ALL
SELECT 'rating_order', COUNT(*) FROM runner_rating r
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = r.order_id)
"""

ORDERS_ITEM_COUNT_SQL = f"WITH {LINES_CTE} SELECT COUNT(*) AS pizza_ordered_cnt FROM lines"

ORDERS_UNIQUE_COUNT_SQL = f"WITH {LINES_CTE} SELECT COUNT(DISTINCT order_id) AS order_cnt FROM lines"

ORDERS_DELIVERED_BY_RUNNER_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id, COUNT(*) AS order_cnt FROM deliveries WHERE cancellation IS NULL GROUP BY runner_id
"""

ORDERS_DELIVERED_BY_PRODUCT_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT l.pizza_id, r.pizza_name, COUNT(*) AS order_cnt
FROM lines l JOIN done USING (order_id) JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
GROUP BY l.pizza_id, r.pizza_name
"""

ORDERS_CUSTOMER_PRODUCT_MIX_SQL = f"""
WITH {LINES_CTE}
SELECT l.customer_id, r.pizza_name, COUNT(*) AS order_cnt
FROM lines l JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
WHERE r.pizza_name IN ('Meatlovers', 'Vegetarian')
GROUP BY l.customer_id, r.pizza_name
"""

ORDERS_LARGEST_BASKET_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT MAX(n) AS max_pizza_in_order
FROM (SELECT order_id, COUNT(*) AS n FROM lines JOIN done USING (order_id) GROUP BY order_id)
"""

ORDERS_CHANGED_ITEMS_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT customer_id,
       COUNT(*) FILTER (exclusions IS NOT NULL OR extras IS NOT NULL) AS changed_pizza_cnt,
       COUNT(*) FILTER (exclusions IS NULL AND extras IS NULL) AS not_changed_pizza_cnt
FROM lines JOIN done USING (order_id) GROUP BY customer_id
"""

ORDERS_BOTH_MODIFIERS_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT COUNT(*) FILTER (exclusions IS NOT NULL AND extras IS NOT NULL) AS exclusions_and_extras_pizza_cnt
FROM lines JOIN done USING (order_id)
"""

ORDERS_BY_HOUR_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS pizza_cnt FROM lines GROUP BY 1
"""

ORDERS_BY_WEEKDAY_SQL = f"""
WITH {LINES_CTE}
SELECT dayname(order_time) AS day_of_week, COUNT(DISTINCT order_id) AS order_cnt FROM lines GROUP BY 1
"""

DELIVERY_WEEKLY_SIGNUPS_SQL = """
SELECT 'Week ' || CAST(CAST(trunc(date_diff('day', DATE '2021-01-01', registration_date) / 7.0) AS BIGINT) + 1
       AS VARCHAR) AS registration_week, COUNT(*) AS runner_signup_cnt
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1
"""

DELIVERY_AVG_PICKUP_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {HEADS_CTE}
SELECT AVG(date_part('minute', d.pickup_time - h.order_time)) AS avg_pickup_time
FROM (SELECT DISTINCT order_id, order_time FROM lines) h JOIN deliveries d USING (order_id) WHERE d.pickup_time IS NOT NULL
"""

DELIVERY_AVG_PICKUP_BY_RUNNER_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {HEADS_CTE}
SELECT d.runner_id, AVG(date_part('minute', d.pickup_time - h.order_time)) AS avg_pickup_time
FROM (SELECT DISTINCT order_id, order_time FROM lines) h JOIN deliveries d USING (order_id) WHERE d.pickup_time IS NOT NULL GROUP BY d.runner_id
"""

DELIVERY_AVG_WAIT_MINUTES_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {HEADS_CTE}
SELECT d.runner_id, AVG(date_sub('minute', h.order_time, d.pickup_time)) AS avg_pickup_time
FROM (SELECT DISTINCT order_id, order_time FROM lines) h JOIN deliveries d USING (order_id) WHERE d.pickup_time IS NOT NULL GROUP BY d.runner_id
"""

DELIVERY_PREP_BY_BASKET_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {HEADS_CTE}
SELECT h.pizza_cnt, AVG(date_part('minute', d.pickup_time - h.order_time)) AS avg_pre_time
FROM heads h JOIN deliveries d USING (order_id) WHERE d.pickup_time IS NOT NULL GROUP BY h.pizza_cnt
"""

DELIVERY_AVG_DISTANCE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT o.customer_id,
       CASE WHEN COUNT(d.distance) > 0
            THEN CAST(CAST(SUM(CAST(d.distance AS DECIMAL(18,6))) AS DECIMAL(18,6)) AS DOUBLE) / COUNT(d.distance)
       END AS avg_distance
FROM (SELECT DISTINCT customer_id, order_id FROM lines) o JOIN deliveries d USING (order_id)
GROUP BY o.customer_id
"""

DELIVERY_DURATION_SPREAD_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS delivery_time_diff FROM deliveries
"""

DELIVERY_SPEED_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT order_id, runner_id, distance,
       CASE WHEN duration <> 0 THEN distance / duration * 60 END AS avg_speed
FROM deliveries WHERE cancellation IS NULL
"""

DELIVERY_SUCCESS_RATE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id,
       CAST(100 - trunc(100.0 * COUNT(*) FILTER (cancellation IS NOT NULL) / COUNT(*)) AS BIGINT)
         AS successful_delivery_pct
FROM deliveries GROUP BY runner_id
"""

DELIVERY_SUCCESS_RATE_EXACT_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id,
       round(100.0 * COUNT(*) FILTER (cancellation IS NULL) / COUNT(*), 2) AS successful_delivery_pct
FROM deliveries GROUP BY runner_id
"""

RATINGS_DELIVERY_REPORT_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {RATINGS_CTE}, {HEADS_CTE}
SELECT h.customer_id, h.order_id, d.runner_id, lr.rating, h.order_time, d.pickup_time,
       CAST(date_part('minute', d.pickup_time - h.order_time) AS INTEGER) AS prepare_time,
       d.duration, CASE WHEN d.duration <> 0 THEN d.distance / d.duration * 60 END AS avg_speed,
       h.pizza_cnt
FROM heads h JOIN deliveries d USING (order_id) JOIN lr USING (order_id)
"""

RUNNER_SCORECARD_SQL = f"""
WITH {DELIVERIES_CTE}, {RATINGS_CTE},
per AS (
  SELECT d.runner_id,
         COUNT(*) FILTER (d.cancellation IS NULL) AS delivered_cnt,
         COUNT(*) FILTER (d.cancellation IS NOT NULL) AS cancelled_cnt,
         round(AVG(CASE WHEN d.cancellation IS NULL AND d.duration <> 0 THEN d.distance / d.duration * 60 END), 10)
           AS avg_speed,
         AVG(lr.rating) AS avg_rating
  FROM deliveries d LEFT JOIN lr USING (order_id) GROUP BY d.runner_id)
SELECT COALESCE(r.runner_id, p.runner_id) AS runner_id,
       COALESCE(p.delivered_cnt, 0) AS delivered_cnt, COALESCE(p.cancelled_cnt, 0) AS cancelled_cnt,
       p.avg_speed, p.avg_rating
FROM runners r FULL JOIN per p ON r.runner_id = p.runner_id
"""

INGREDIENTS_STANDARD_SQL = f"""
WITH {RECIPE_ITEMS_CTE}
SELECT r.pizza_id, r.pizza_name,
       string_agg(t.topping_name, ', ' ORDER BY t.topping_name COLLATE "C") AS toppings
FROM recipe_items i JOIN pizza_toppings t ON i.topping_id = t.topping_id
JOIN pizza_recipes r ON i.pizza_id = r.pizza_id
GROUP BY r.pizza_id, r.pizza_name
"""


def _top_modifier_sql(column: str) -> str:
    return f"""
WITH {LINES_CTE},
c AS (SELECT topping_id, COUNT(*) AS fre FROM (SELECT unnest({column}) AS topping_id FROM lines) GROUP BY 1)
SELECT t.topping_name, c.fre FROM c JOIN pizza_toppings t ON c.topping_id = t.topping_id
WHERE c.fre = (SELECT MAX(fre) FROM c)
"""


INGREDIENTS_TOP_EXTRA_SQL = _top_modifier_sql("extras")

INGREDIENTS_TOP_EXCLUSION_SQL = _top_modifier_sql("exclusions")


def _label_part(label: str, column: str) -> str:
    return f"""(SELECT CASE WHEN COUNT(t.topping_name) > 0
                   THEN '{label}' || string_agg(t.topping_name, ', ' ORDER BY u.id) ELSE '' END
            FROM (SELECT unnest(l.{column}) AS id) u JOIN pizza_toppings t ON t.topping_id = u.id)"""


INGREDIENTS_ITEM_LABEL_SQL = f"""
WITH {LINES_CTE}
SELECT l.order_id,
       r.pizza_name || {_label_part(' - Exclude ', 'exclusions')} || {_label_part(' - Extra ', 'extras')}
         AS order_item
FROM lines l JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
"""

INGREDIENTS_ITEM_LIST_SQL = f"""
WITH {LINES_CTE},
numbered AS (SELECT row_number() OVER () AS line_no, l.*, r.pizza_name,
                    COALESCE(list_transform(string_split(r.toppings, ','), lambda x: CAST(trim(x) AS INTEGER)),
                             []::INTEGER[]) AS recipe
             FROM lines l JOIN pizza_recipes r ON l.pizza_id = r.pizza_id),
cand AS (SELECT line_no, order_id, pizza_name, t.topping_id, t.topping_name,
                (CASE WHEN list_contains(recipe, t.topping_id) THEN 1 ELSE 0 END)
              - (CASE WHEN list_contains(COALESCE(exclusions, []::INTEGER[]), t.topping_id) THEN 1 ELSE 0 END)
              + (CASE WHEN list_contains(COALESCE(extras, []::INTEGER[]), t.topping_id) THEN 1 ELSE 0 END) AS qty
         FROM numbered n JOIN pizza_toppings t
           ON list_contains(n.recipe, t.topping_id) OR list_contains(COALESCE(n.extras, []::INTEGER[]), t.topping_id))
SELECT order_id,
       pizza_name || ': ' || string_agg(CASE WHEN qty = 2 THEN '2x' ELSE '' END || topping_name, ', '
                                        ORDER BY lower(topping_name), topping_name COLLATE "C") AS order_ingredients
FROM cand WHERE qty > 0 GROUP BY line_no, order_id, pizza_name
"""

INGREDIENTS_TOTAL_USAGE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}, {RECIPE_ITEMS_CTE},
dl AS (SELECT l.* FROM lines l JOIN done USING (order_id)),
uses AS (
  SELECT i.topping_id, 1 AS s FROM dl JOIN recipe_items i ON dl.pizza_id = i.pizza_id
  UNION ALL SELECT unnest(exclusions), -1 FROM dl
  UNION ALL SELECT unnest(extras), 1 FROM dl)
SELECT t.topping_name, CAST(SUM(s) AS BIGINT) AS ingredient_cnt
FROM uses u JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY t.topping_name
"""

_PRICE = "CASE r.pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 END"

PRICING_REVENUE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT CAST(SUM({_PRICE}) AS BIGINT) AS total_sales
FROM lines l JOIN done USING (order_id) JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
"""

PRICING_WITH_EXTRAS_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE}
SELECT CAST(SUM({_PRICE} + 1 * COALESCE(len(l.extras), 0)) AS BIGINT) AS total_sales
FROM lines l JOIN done USING (order_id) JOIN pizza_recipes r ON l.pizza_id = r.pizza_id
"""

PRICING_NET_REVENUE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE},
sales AS (SELECT l.order_id, SUM({_PRICE}) AS sales
          FROM lines l JOIN pizza_recipes r ON l.pizza_id = r.pizza_id GROUP BY l.order_id)
SELECT CAST(CAST(SUM(s.sales - CAST(d.distance AS DECIMAL(18,6)) * 0.30) AS DECIMAL(18,8)) AS DOUBLE)
         AS total_revenue
FROM sales s JOIN deliveries d USING (order_id) WHERE d.cancellation IS NULL
"""

QUALITY_ORDER_SOURCES_SQL = """
WITH known AS (SELECT order_id FROM customer_orders UNION SELECT order_id FROM runner_orders UNION SELECT order_id FROM runner_rating)
SELECT order_id, order_id IN (SELECT order_id FROM customer_orders) AS in_orders,
       order_id IN (SELECT order_id FROM runner_orders) AS in_deliveries,
       order_id IN (SELECT order_id FROM runner_rating) AS in_ratings
FROM known
"""

DELIVERY_CANCELLATIONS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id, lower(regexp_extract(cancellation, '\\S+')) AS cancelled_by, COUNT(*) AS cancelled_cnt
FROM deliveries WHERE cancellation IS NOT NULL GROUP BY ALL
"""

INGREDIENTS_TOPPING_SWAPS_SQL = f"""
WITH {LINES_CTE},
pairs AS (SELECT exclusions, extras, unnest(range(1, least(len(exclusions), len(extras)) + 1)) AS i
          FROM lines WHERE exclusions IS NOT NULL AND extras IS NOT NULL),
counts AS (SELECT exclusions[i] AS removed_id, extras[i] AS added_id, COUNT(*) AS swap_cnt FROM pairs GROUP BY ALL)
SELECT removed_id, added_id, r.topping_name AS removed_name, a.topping_name AS added_name, swap_cnt
FROM counts LEFT JOIN pizza_toppings r ON r.topping_id = removed_id LEFT JOIN pizza_toppings a ON a.topping_id = added_id
"""

DELIVERY_PEAK_LOAD_SQL = f"""
WITH {DELIVERIES_CTE},
d AS (SELECT pickup_time AS s, pickup_time + to_minutes(duration) AS e FROM deliveries
      WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0),
moments AS (SELECT s AS t FROM d
            UNION SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM d),
load AS (SELECT t, (SELECT COUNT(*) FROM d WHERE s <= t AND t < e) AS cnt FROM moments)
SELECT CAST(t AS DATE) AS day, MAX(cnt) AS peak_cnt, arg_min(t, (-cnt, t)) AS peak_time FROM load GROUP BY 1
"""

RUNNER_PAYROLL_TABLE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT runner_id, CAST(date_trunc('month', pickup_time) AS DATE) AS pay_month, COUNT(*) AS delivery_cnt,
       COUNT(*) FILTER (distance IS NULL) AS no_distance_cnt,
       COALESCE(SUM(distance), 0) AS total_km, COALESCE(SUM(distance), 0) * CAST(0.3 AS DOUBLE) AS pay
FROM deliveries WHERE cancellation IS NULL GROUP BY 1, 2
"""

DELIVERY_DAILY_CLOSE_SQL = f"""
WITH {LINES_CTE}, {DELIVERIES_CTE},
per_order AS (SELECT l.order_id, CAST(MIN(l.order_time) AS DATE) AS day, COALESCE(SUM({_PRICE}), 0) AS sales
              FROM lines l LEFT JOIN pizza_recipes r ON l.pizza_id = r.pizza_id GROUP BY l.order_id),
known AS (SELECT o.*, d.distance, d.order_id IS NOT NULL AND d.cancellation IS NULL AS delivered,
                 d.cancellation IS NOT NULL AS cancelled
          FROM per_order o LEFT JOIN deliveries d ON o.order_id = d.order_id),
per_day AS (SELECT day, COUNT(*) AS order_cnt, COUNT(*) FILTER (delivered) AS delivered_cnt,
                   COUNT(*) FILTER (cancelled) AS cancelled_cnt,
                   CAST(COALESCE(SUM(sales) FILTER (delivered), 0) AS BIGINT) AS sales,
                   COALESCE(SUM(distance * CAST(0.3 AS DOUBLE)) FILTER (delivered), 0) AS runner_pay
            FROM known GROUP BY day)
SELECT *, sales - runner_pay AS left_over FROM per_day
"""
