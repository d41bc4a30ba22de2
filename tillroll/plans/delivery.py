"""Pizza delivery: cleaning the app exports, then order and courier metrics.

Three cleaned tables feed every analysis:

* **lines** - one row per ordered pizza (identical rows stay separate), with
  the modifier texts parsed to topping id arrays;
* **deliveries** - one row per order from the courier export, with repeated
  exports collapsed and pickup time, distance and duration typed;
* **recipe items** - one row per recipe ingredient.

An item is *delivered* when its order has a delivery row with NULL
cancellation; *ordered* includes cancelled orders. Lines are reduced to the
grain a metric needs (per order, per order and product, ...) with an aggregate
before they meet the deliveries, so the join shuffles counts, not pizzas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.functions.dates import minute_field
from tillroll.operators import latest_per_key

# Longest accepted review, in Unicode code points.
MAX_REVIEW_CHARS = 100
VALID_RATINGS = (1, 2, 3, 4, 5)
# Sign-up weeks count from this anchor in blocks of seven days.
SIGNUP_ANCHOR = "2021-01-01"


# ---------------------------------------------------------------- cleaning


ROUTE = "table"


def route_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Every raw ordered pizza once, tagged for the lines table or the quarantine.

    Rows with ``table = 'lines'`` carry ``exclusions`` and ``extras`` parsed to
    ARRAY<INT> (NULL when missing), keeping written order and repeats. A row whose
    list holds an element that is empty or not a whole number is tagged
    ``'quarantine'`` and keeps its raw texts in ``raw_exclusions`` and
    ``raw_extras`` with ``reason`` naming the column. Writing this one DataFrame
    partitioned by ``table`` stores both tables in a single pass over the input.
    """
    ex_ok = text.id_list_readable(F.col("exclusions"))
    xt_ok = text.id_list_readable(F.col("extras"))
    ok = ex_ok & xt_ok
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        F.when(ok, text.id_list(F.col("exclusions"))).alias("exclusions"),
        F.when(ok, text.id_list(F.col("extras"))).alias("extras"),
        "order_time",
        F.when(~ok, F.col("exclusions")).alias("raw_exclusions"),
        F.when(~ok, F.col("extras")).alias("raw_extras"),
        F.when(~ex_ok, F.lit("exclusions")).when(~xt_ok, F.lit("extras")).alias("reason"),
        F.when(ok, F.lit("lines")).otherwise(F.lit("quarantine")).alias(ROUTE),
    )


def order_lines(customer_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ordered pizzas into (lines, quarantine); see ``route_order_lines``.

    Lines plus quarantine always equal the input row count.
    """
    routed = route_order_lines(customer_orders)
    lines = routed.where(F.col(ROUTE) == "lines").select(
        "order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"
    )
    quarantine = routed.where(F.col(ROUTE) == "quarantine").select(
        "order_id",
        "customer_id",
        "pizza_id",
        F.col("raw_exclusions").alias("exclusions"),
        F.col("raw_extras").alias("extras"),
        "order_time",
        "reason",
    )
    return lines, quarantine


def _typed_deliveries() -> list[Column]:
    """Typed courier columns: timestamp, kilometres, whole minutes, cancellation text."""
    return [
        F.col("order_id"),
        F.col("runner_id"),
        text.parse_pickup(F.col("pickup_time")).alias("pickup_time"),
        text.parse_distance(F.col("distance")).alias("distance"),
        text.parse_duration(F.col("duration")).alias("duration"),
        text.clean_text(F.col("cancellation")).alias("cancellation"),
    ]


def route_deliveries(runner_orders: DataFrame) -> DataFrame:
    """One typed row per order tagged ``'deliveries'``, plus one row tagged
    ``'quarantine'`` per present but unreadable value (``column_name``, ``raw_value``).

    Rows repeated for one ``order_id`` are copies and collapse to one. Missing
    values (NULL, '' or 'null') become NULL; unreadable ones become NULL too.
    """
    orders = runner_orders.dropDuplicates(["order_id"])
    none = F.lit(None).cast("string")

    def issue(name: str, readable: Column) -> Column:
        bad = ~text.is_missing(F.col(name)) & ~readable
        return F.when(
            bad, F.struct(F.lit("quarantine").alias(ROUTE), F.lit(name).alias("column_name"), F.col(name).alias("raw_value"))
        )

    targets = F.array_compact(
        F.array(
            F.struct(F.lit("deliveries").alias(ROUTE), none.alias("column_name"), none.alias("raw_value")),
            issue("pickup_time", text.pickup_readable(F.col("pickup_time"))),
            issue("distance", text.distance_readable(F.col("distance"))),
            issue("duration", text.duration_readable(F.col("duration"))),
        )
    )
    return orders.select(*_typed_deliveries(), F.explode(targets).alias("t")).select(
        "*", F.col(f"t.{ROUTE}").alias(ROUTE), "t.column_name", "t.raw_value"
    ).drop("t")


def deliveries(runner_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the courier export into (deliveries, quarantine); see ``route_deliveries``.

    The deliveries are a plain projection of the de-duplicated export, so
    analyses that only read them never evaluate the quarantine checks.
    """
    out = runner_orders.dropDuplicates(["order_id"]).select(*_typed_deliveries())
    quarantine = route_deliveries(runner_orders).where(F.col(ROUTE) == "quarantine").select(
        "order_id", "column_name", "raw_value"
    )
    return out, quarantine


def recipe_items(pizza_recipes: DataFrame) -> DataFrame:
    """``pizza_id, toppings``: one row per element of each recipe's topping list.

    Repeats are kept; a NULL or blank list gives no rows. An element that is not
    a whole number stops the job with an error naming the ``pizza_id``.
    """
    elements = pizza_recipes.where(~text.is_missing(F.col("toppings"))).select(
        "pizza_id", F.explode(text.id_list_elements(F.col("toppings"))).alias("element")
    )
    readable = F.col("element").rlike(text.WHOLE_NUMBER) & F.col("element").try_cast("int").isNotNull()
    failure = F.raise_error(
        F.concat(F.lit("unreadable topping id in recipe of pizza_id "), F.col("pizza_id").cast("string"))
    )
    return elements.select(
        "pizza_id",
        F.when(readable, F.col("element").try_cast("int")).otherwise(failure.cast("int")).alias("toppings"),
    )


def ratings(runner_rating: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into (valid, quarantine).

    The review is trimmed and an empty result becomes NULL. Valid: rating 1 to 5
    and a trimmed review of at most 100 code points. Invalid rows carry ``reason``
    'rating' or 'review' (rating is checked first).
    """
    rating_ok = F.col("rating").isNotNull() & F.col("rating").isin(*VALID_RATINGS)
    trimmed = text.strip_ws(F.col("review"))
    review_ok = F.col("review").isNull() | (F.char_length(trimmed) <= MAX_REVIEW_CHARS)
    valid = runner_rating.where(rating_ok & review_ok).select(
        "rating_id",
        "order_id",
        "rating",
        F.when(trimmed != "", trimmed).alias("review"),
        "rating_time",
    )
    quarantine = runner_rating.where(~(rating_ok & review_ok)).select(
        *runner_rating.columns,
        F.when(~rating_ok, F.lit("rating")).otherwise(F.lit("review")).alias("reason"),
    )
    return valid, quarantine


def latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """``order_id, rating_time, rating_id, rating``: the newest rating from 1 to 5 per order,
    ties on time going to the higher ``rating_id``. The review's length doesn't matter."""
    return latest_per_key(
        ratings_df.where(F.col("rating").isin(*VALID_RATINGS)).select("order_id", "rating_time", "rating_id", "rating"),
        ["order_id"],
        ["rating_time", "rating_id"],
    )


# ---------------------------------------------------------------- helpers


def delivered(deliveries_df: DataFrame) -> DataFrame:
    """Order ids of deliveries with NULL cancellation."""
    return deliveries_df.where(F.col("cancellation").isNull()).select("order_id")


def speed(distance: Column, duration: Column) -> Column:
    """Kilometres per hour, ``distance / duration * 60``; NULL when undefined."""
    return F.try_divide(distance, duration) * F.lit(60.0)


# ---------------------------------------------------------------- order metrics


def item_count(lines: DataFrame) -> DataFrame:
    """``pizza_ordered_cnt``: all lines, identical ones counted separately."""
    return lines.agg(F.count(F.lit(1)).alias("pizza_ordered_cnt"))


def unique_order_count(lines: DataFrame) -> DataFrame:
    """``order_cnt``: distinct order ids among the lines."""
    return lines.agg(F.count_distinct("order_id").alias("order_cnt"))


def delivered_by_runner(deliveries_df: DataFrame) -> DataFrame:
    """``runner_id, order_cnt``: delivered orders per runner."""
    return (
        deliveries_df.where(F.col("cancellation").isNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("order_cnt"))
    )


def delivered_by_product(lines: DataFrame, deliveries_df: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """``pizza_id, pizza_name, order_cnt``: delivered lines per known product."""
    done = lines.select("order_id", "pizza_id").join(delivered(deliveries_df), "order_id", "left_semi")
    counts = done.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("order_cnt"))
    return counts.join(pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id").select("pizza_id", "pizza_name", "order_cnt")


def customer_product_mix(
    lines: DataFrame, pizza_recipes: DataFrame, names: tuple[str, ...] = ("Meatlovers", "Vegetarian")
) -> DataFrame:
    """``customer_id, pizza_name, order_cnt``: lines per customer for the named products."""
    per_customer = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("cnt"))
    products = pizza_recipes.where(F.col("pizza_name").isin(*names)).select("pizza_id", "pizza_name")
    return (
        per_customer.join(products, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.sum("cnt").cast("bigint").alias("order_cnt"))
    )


def largest_basket(lines: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """``max_pizza_in_order``: most lines in one delivered order (NULL if none)."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("cnt"))
    done = per_order.join(delivered(deliveries_df), "order_id", "left_semi")
    return done.agg(F.max("cnt").cast("bigint").alias("max_pizza_in_order"))


def changed_items(lines: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """``customer_id, changed_pizza_cnt, not_changed_pizza_cnt`` over delivered lines."""
    changed = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.count_if(changed).alias("chg"), F.count_if(~changed).alias("same")
    )
    done = per_order.join(delivered(deliveries_df), "order_id", "left_semi")
    return done.groupBy("customer_id").agg(
        F.sum("chg").cast("bigint").alias("changed_pizza_cnt"),
        F.sum("same").cast("bigint").alias("not_changed_pizza_cnt"),
    )


def both_modifiers(lines: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """``exclusions_and_extras_pizza_cnt``: delivered lines with both lists present."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    per_order = lines.groupBy("order_id").agg(F.count_if(both).alias("cnt"))
    done = per_order.join(delivered(deliveries_df), "order_id", "left_semi")
    return done.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("exclusions_and_extras_pizza_cnt"))


def by_hour(lines: DataFrame) -> DataFrame:
    """``hour_of_day, pizza_cnt``: lines per hour of order time; empty hours omitted."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("pizza_cnt")
    )


def by_weekday(lines: DataFrame) -> DataFrame:
    """``day_of_week, order_cnt``: distinct orders per English weekday name."""
    return lines.groupBy(F.date_format("order_time", "EEEE").alias("day_of_week")).agg(
        F.count_distinct("order_id").alias("order_cnt")
    )


# ---------------------------------------------------------------- courier metrics


def weekly_signups(runners: DataFrame, anchor: str = SIGNUP_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day block from ``anchor`` (not calendar weeks)."""
    week = (F.datediff("registration_date", F.lit(anchor).cast("date")) / 7).cast("int") + 1
    return (
        runners.where(F.col("registration_date").isNotNull())
        .groupBy(F.concat(F.lit("Week "), week.cast("string")).alias("registration_week"))
        .agg(F.count(F.lit(1)).alias("runner_signup_cnt"))
    )


def _order_heads(lines: DataFrame) -> DataFrame:
    """One row per order: ``order_id, customer_id, order_time, pizza_cnt``."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizza_cnt"),
    )


def _picked(orders: DataFrame, deliveries_df: DataFrame, elapsed: bool = False) -> DataFrame:
    """Picked-up orders among ``orders`` (order_id, order_time) with ``prep``: the minute field of pickup minus order time
    (75 minutes reads as 15), or with ``elapsed`` the whole minutes between them."""
    picked = deliveries_df.where(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")
    prep = (
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time")).cast("int")
        if elapsed
        else minute_field(F.col("pickup_time"), F.col("order_time"))
    )
    return orders.join(picked, "order_id").withColumn("prep", prep)


def avg_pickup(lines: DataFrame, deliveries_df: DataFrame, by_runner: bool = False, elapsed: bool = False) -> DataFrame:
    """Mean minutes from order to pickup over all picked-up orders (or per runner).

    An order whose lines carry two order times counts once for each.
    """
    picked = _picked(lines.select("order_id", "order_time").distinct(), deliveries_df, elapsed)
    if by_runner:
        return picked.groupBy("runner_id").agg(F.avg("prep").alias("avg_pickup_time"))
    return picked.agg(F.avg("prep").alias("avg_pickup_time"))


def prep_by_basket(lines: DataFrame, deliveries_df: DataFrame, elapsed: bool = False) -> DataFrame:
    """``pizza_cnt, avg_pre_time``: mean order-to-pickup minute field by order size."""
    return (
        _picked(_order_heads(lines), deliveries_df, elapsed)
        .groupBy("pizza_cnt")
        .agg(F.avg("prep").alias("avg_pre_time"))
    )


def avg_distance(lines: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """``customer_id, avg_distance`` over each customer's distinct orders with a delivery row."""
    orders = lines.select("customer_id", "order_id").distinct()
    return (
        orders.join(deliveries_df.select("order_id", "distance"), "order_id")
        .groupBy("customer_id")
        .agg(F.avg("distance").alias("avg_distance"))
    )


def duration_spread(deliveries_df: DataFrame) -> DataFrame:
    """``delivery_time_diff``: longest minus shortest duration."""
    return deliveries_df.agg(
        (F.max("duration") - F.min("duration")).cast("int").alias("delivery_time_diff")
    )


def delivery_speed(deliveries_df: DataFrame) -> DataFrame:
    """``order_id, runner_id, distance, avg_speed`` for delivered orders."""
    return deliveries_df.where(F.col("cancellation").isNull()).select(
        "order_id", "runner_id", "distance", speed(F.col("distance"), F.col("duration")).alias("avg_speed")
    )


def peak_load(deliveries_df: DataFrame) -> DataFrame:
    """``day, peak_cnt, peak_time``: the most deliveries under way at one moment of each day, and the first such moment.

    A delivery is under way from its pickup up to, but not including, pickup plus duration. One that goes past
    midnight is cut there and opens the next day. Pickups and ends are summed per second before any window, so the
    running count of a day passes over 86,400 rows at most, however many deliveries there are.
    """
    start = F.col("pickup_time")
    under_way = deliveries_df.where(F.col("cancellation").isNull() & start.isNotNull() & (F.col("duration") > 0)).select(
        start.alias("start"), (start + F.make_dt_interval(mins=F.col("duration"))).alias("end")
    )
    second = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t).cast("int")
    first, last = F.to_date("start"), F.to_date("end")
    day = F.col("day")
    events = under_way.select("*", F.explode(F.sequence(first, last)).alias("day")).select(
        "day",
        F.inline(F.array(
            F.struct(F.when(day == first, second("start")).otherwise(0).alias("second"), F.lit(1).alias("change")),
            F.struct(F.when(day == last, second("end")).alias("second"), F.lit(-1).alias("change")),
        )),
    )
    changes = events.where("second is not null").groupBy("day", "second").agg(F.sum("change").alias("change"))
    running = changes.select("day", "second", F.sum("change").over(Window.partitionBy("day").orderBy("second")).alias("cnt"))
    peak = running.groupBy("day").agg(F.max(F.struct("cnt", (-F.col("second")).alias("back"))).alias("p")).where("p.cnt > 0")
    return peak.select("day", F.col("p.cnt").alias("peak_cnt"), (day.cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("p.back"))).alias("peak_time"))


def payroll(deliveries_df: DataFrame, per_km: float) -> DataFrame:
    """``runner_id, pay_month, delivery_cnt, no_distance_cnt, total_km, pay``: what runners are owed per month of pickup.

    Deliveries without a pickup time make a month of their own, NULL; those without a distance earn nothing yet.
    """
    done = deliveries_df.where(F.col("cancellation").isNull())
    km = F.coalesce(F.sum("distance"), F.lit(0.0))
    return done.groupBy("runner_id", F.trunc("pickup_time", "month").alias("pay_month")).agg(
        F.count(F.lit(1)).alias("delivery_cnt"), F.count_if(F.col("distance").isNull()).alias("no_distance_cnt"),
        km.alias("total_km"), (km * F.lit(per_km)).alias("pay"),
    )


def success_rate(deliveries_df: DataFrame, exact: bool = False) -> DataFrame:
    """``100 - (100 * cancelled div orders)`` per runner, truncating as integers do.

    With ``exact`` the share of delivered orders is a percentage rounded to two
    decimals instead (one cancellation in three gives 66.67, not 67).
    """
    counts = deliveries_df.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("cancellation").isNotNull()).alias("c")
    )
    if exact:
        pct = F.round((F.col("n") - F.col("c")) * 100.0 / F.col("n"), 2)
    else:
        pct = F.expr("100 - 100 * c div n")
    return counts.select("runner_id", pct.alias("successful_delivery_pct"))


def delivery_report(lines: DataFrame, deliveries_df: DataFrame, runner_rating: DataFrame) -> DataFrame:
    """One row per order with a rating, lines and a delivery row (cancelled included)."""
    rated = latest_ratings(runner_rating).select("order_id", "rating")
    joined = _order_heads(lines).join(deliveries_df, "order_id").join(rated, "order_id")
    return joined.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        minute_field(F.col("pickup_time"), F.col("order_time")).alias("prepare_time"),
        "duration",
        speed(F.col("distance"), F.col("duration")).alias("avg_speed"),
        "pizza_cnt",
    )


def runner_scorecard(runners: DataFrame, deliveries_df: DataFrame, runner_rating: DataFrame) -> DataFrame:
    """Per runner (listed or seen delivering): counts, success, speed and rating."""
    rated = latest_ratings(runner_rating).select("order_id", "rating")
    done = F.col("cancellation").isNull()
    per_runner = (
        deliveries_df.join(rated, "order_id", "left")
        .groupBy("runner_id")
        .agg(
            F.count_if(done).alias("delivered_cnt"),
            F.count_if(~done).alias("cancelled_cnt"),
            F.avg(F.when(done, speed(F.col("distance"), F.col("duration")))).alias("avg_speed"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    everyone = runners.select("runner_id").join(per_runner, "runner_id", "full")
    return everyone.select(
        "runner_id",
        F.coalesce("delivered_cnt", F.lit(0)).cast("bigint").alias("delivered_cnt"),
        F.coalesce("cancelled_cnt", F.lit(0)).cast("bigint").alias("cancelled_cnt"),
        "avg_speed",
        "avg_rating",
    )


# ---------------------------------------------------------------- data quality


def parse_report(runner_orders: DataFrame) -> DataFrame:
    """Per raw courier column: missing, readable and unreadable values over distinct orders."""
    orders = runner_orders.dropDuplicates(["order_id"])
    cols = [
        ("pickup_time", text.pickup_readable(F.col("pickup_time"))),
        ("distance", text.distance_readable(F.col("distance"))),
        ("duration", text.duration_readable(F.col("duration"))),
        ("cancellation", F.lit(True)),
    ]
    missing = {name: text.is_missing(F.col(name)) for name, _ in cols}
    counts = orders.agg(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.count_if(missing[name]).alias("missing_cnt"),
                    F.count_if(~missing[name] & ok).alias("ok_cnt"),
                    F.count_if(~missing[name] & ~ok).alias("bad_cnt"),
                )
                for name, ok in cols
            ]
        ).alias("counts")
    )
    return counts.select(F.inline("counts"))


def cancellations(deliveries_df: DataFrame) -> DataFrame:
    """``runner_id, cancelled_by, cancelled_cnt``: cancelled orders by the first word of the reason, in lower case."""
    reason = F.regexp_replace("cancellation", r"^\s+", "")
    word = F.lower(F.split_part(F.regexp_replace(reason, r"\s", " "), F.lit(" "), F.lit(1)))
    cancelled = deliveries_df.where(F.col("cancellation").isNotNull())
    return cancelled.groupBy("runner_id", word.alias("cancelled_by")).agg(F.count(F.lit(1)).alias("cancelled_cnt"))


def order_sources(customer_orders: DataFrame, runner_orders: DataFrame, runner_rating: DataFrame) -> DataFrame:
    """``order_id, in_orders, in_deliveries, in_ratings``: every order that any system knows, and which ones do."""
    flags = ["in_orders", "in_deliveries", "in_ratings"]
    known = [
        table.select("order_id", *[F.lit(flag == own).alias(flag) for flag in flags]).where(F.col("order_id").isNotNull())
        for own, table in zip(flags, (customer_orders, runner_orders, runner_rating))
    ]
    every = known[0].unionByName(known[1]).unionByName(known[2])
    return every.groupBy("order_id").agg(*[F.bool_or(flag).alias(flag) for flag in flags])


def orphan_report(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runner_rating: DataFrame,
    pizza_recipes: DataFrame,
    runners: DataFrame,
) -> DataFrame:
    """Fact rows whose ids do not resolve, one row per reference checked."""
    order_ids = customer_orders.select("order_id").distinct()
    one_per_order = runner_orders.dropDuplicates(["order_id"])

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("orphan_cnt"))

    return (
        count("order_pizza", customer_orders.join(pizza_recipes.select("pizza_id"), "pizza_id", "left_anti"))
        .unionByName(
            count("order_delivery", order_ids.join(runner_orders.select("order_id"), "order_id", "left_anti"))
        )
        .unionByName(
            count("delivery_runner", one_per_order.join(runners.select("runner_id"), "runner_id", "left_anti"))
        )
        .unionByName(count("rating_order", runner_rating.join(order_ids, "order_id", "left_anti")))
    )
