"""Declared schemas of the raw input tables.

Every reader applies one of these instead of inferring types, so a file with a
drifting type fails at read time rather than deep inside a job. Ids are 64-bit
except catalogue ids (products, toppings, plans, regions, nodes), which are INT.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT, BIGINT, TEXT, DATE, TS = IntegerType(), LongType(), StringType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # loyalty
    "menu": _schema(("product_id", INT), ("product_name", TEXT), ("price", INT)),
    "members": _schema(("customer_id", TEXT), ("join_date", DATE)),
    "purchases": _schema(("customer_id", TEXT), ("order_date", DATE), ("product_id", INT)),
    # delivery
    "pizza_toppings": _schema(("topping_id", INT), ("topping_name", TEXT)),
    "pizza_recipes": _schema(("pizza_id", INT), ("pizza_name", TEXT), ("toppings", TEXT)),
    "runners": _schema(("runner_id", BIGINT), ("registration_date", DATE)),
    "customer_orders": _schema(
        ("order_id", BIGINT),
        ("customer_id", BIGINT),
        ("pizza_id", INT),
        ("exclusions", TEXT),
        ("extras", TEXT),
        ("order_time", TS),
    ),
    "runner_orders": _schema(
        ("order_id", BIGINT),
        ("runner_id", BIGINT),
        ("pickup_time", TEXT),
        ("distance", TEXT),
        ("duration", TEXT),
        ("cancellation", TEXT),
    ),
    "runner_rating": _schema(
        ("rating_id", BIGINT),
        ("order_id", BIGINT),
        ("rating", INT),
        ("review", TEXT),
        ("rating_time", TS),
    ),
    # subscriptions
    "plans": _schema(("plan_id", INT), ("plan_name", TEXT), ("price", DecimalType(5, 2))),
    "subscriptions": _schema(("customer_id", BIGINT), ("plan_id", INT), ("start_date", DATE)),
    # bank
    "customer_nodes": _schema(
        ("customer_id", BIGINT),
        ("region_id", INT),
        ("region_name", TEXT),
        ("node_id", INT),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    "customer_transactions": _schema(
        ("customer_id", BIGINT), ("txn_date", DATE), ("txn_type", TEXT), ("txn_amount", INT)
    ),
}
