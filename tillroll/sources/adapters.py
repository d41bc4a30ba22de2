"""Bring tables laid out the classic case-study way into the declared schemas.

Some installations keep product names apart from recipes (``pizza_names``),
region names apart from allocations (``regions``), call purchases ``sales``,
and use 32-bit ids. These helpers join the small name tables in and cast every
column to the declared type, so the analyses run unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their types.

    Columns the frame lacks are added as NULL; extra columns are dropped.
    """
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table].fields
        ]
    )


def purchases_from_sales(sales: DataFrame) -> DataFrame:
    """``sales(customer_id, order_date, product_id)`` as the purchases table."""
    return conform(sales, "purchases")


def recipes_with_names(pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Recipes with their product names: ``pizza_id, pizza_name, toppings``.

    Every named product is kept, with a NULL recipe when it has none.
    """
    joined = pizza_names.join(pizza_recipes.select("pizza_id", "toppings"), "pizza_id", "left")
    return conform(joined, "pizza_recipes")


def nodes_with_region_names(customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Allocations with the region name on every row (NULL for an unknown region)."""
    joined = customer_nodes.join(regions.select("region_id", "region_name"), "region_id", "left")
    return conform(joined, "customer_nodes")
