"""Loyalty jobs over ``purchases``, ``members`` and ``menu``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillroll.plans import loyalty
from tillroll.sources import read_table, read_tables, write_table
from tillroll.sources.sinks import new_location


def loyalty_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount each customer spent at menu prices."""
    return loyalty.total_spend(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days on which each customer bought anything."""
    return loyalty.visit_days(read_table(spark, data_dir, "purchases"))


def loyalty_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dishes each customer bought on their first purchase day."""
    return loyalty.first_items(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most bought product with its purchase count, ties kept."""
    return loyalty.best_seller(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most bought dish or dishes, ties kept."""
    return loyalty.favourite_items(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes each member bought on the first day strictly after joining."""
    return loyalty.first_after_join(*read_tables(spark, data_dir, "purchases", "members", "menu"))


def loyalty_first_on_or_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes each member bought on the first day on or after joining (the join day counts)."""
    return loyalty.first_after_join(*read_tables(spark, data_dir, "purchases", "members", "menu"), inclusive=True)


def loyalty_last_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes each member bought on the last day strictly before joining."""
    return loyalty.last_before_join(*read_tables(spark, data_dir, "purchases", "members", "menu"))


def loyalty_pre_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and spend of each member before joining."""
    return loyalty.pre_join_totals(*read_tables(spark, data_dir, "purchases", "members", "menu"))


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every customer: ten per currency unit, doubled on sushi."""
    return loyalty.points(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member points with a double-points first week, up to the cutoff date."""
    return loyalty.promo_points(*read_tables(spark, data_dir, "purchases", "members", "menu"))


def loyalty_member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the member sales table (flag and visit rank per purchase) and returns it."""
    table = loyalty.member_ranking(*read_tables(spark, data_dir, "purchases", "members", "menu"))
    return write_table(table, new_location(spark, "member_sales"))


def loyalty_dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes bought together on one visit, and how much more often than by chance."""
    return loyalty.dish_pairs(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have stayed away longer than ever before, with what they have spent."""
    return loyalty.winback_list(*read_tables(spark, data_dir, "purchases", "menu"))


def loyalty_member_monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member points per calendar month, with a double-points first week."""
    return loyalty.member_monthly_points(*read_tables(spark, data_dir, "purchases", "members", "menu"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of purchases, counted by a frequent-items sketch."""
    return loyalty.top_products(read_table(spark, data_dir, "purchases"))


_JOIN_DATES = """
  j AS (SELECT customer_id, MIN(join_date) AS join_date FROM members
        WHERE join_date IS NOT NULL GROUP BY customer_id)"""

LOYALTY_TOTAL_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spend
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL
GROUP BY p.customer_id
"""

LOYALTY_VISIT_DAYS_SQL = """
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS cnt_visit
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LOYALTY_FIRST_ITEMS_SQL = """
WITH f AS (SELECT customer_id, MIN(order_date) AS d FROM purchases
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT DISTINCT p.customer_id, m.product_name
FROM purchases p JOIN f ON p.customer_id = f.customer_id AND p.order_date = f.d
JOIN menu m ON p.product_id = m.product_id
"""

LOYALTY_BEST_SELLER_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS cnt_ord FROM purchases
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT c.product_id, m.product_name, CAST(c.cnt_ord AS BIGINT) AS cnt_ord
FROM c JOIN menu m ON c.product_id = m.product_id
WHERE c.cnt_ord = (SELECT MAX(cnt_ord) FROM c)
"""

LOYALTY_FAVOURITE_ITEMS_SQL = """
WITH c AS (SELECT p.customer_id, p.product_id, m.product_name, COUNT(*) AS cnt_ord
           FROM purchases p JOIN menu m ON p.product_id = m.product_id
           WHERE p.customer_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY cnt_ord DESC) AS rk FROM c)
SELECT customer_id, product_id, product_name, CAST(cnt_ord AS BIGINT) AS cnt_ord FROM r WHERE rk = 1
"""

LOYALTY_FIRST_AFTER_JOIN_SQL = f"""
WITH {_JOIN_DATES},
a AS (SELECT p.*, RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
      FROM purchases p JOIN j ON p.customer_id = j.customer_id WHERE p.order_date > j.join_date)
SELECT a.customer_id, m.product_name FROM a JOIN menu m ON a.product_id = m.product_id WHERE a.rk = 1
"""

LOYALTY_FIRST_ON_OR_AFTER_JOIN_SQL = f"""
WITH {_JOIN_DATES},
a AS (SELECT p.*, RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
      FROM purchases p JOIN j ON p.customer_id = j.customer_id WHERE p.order_date >= j.join_date)
SELECT a.customer_id, m.product_name FROM a JOIN menu m ON a.product_id = m.product_id WHERE a.rk = 1
"""

LOYALTY_LAST_BEFORE_JOIN_SQL = f"""
WITH {_JOIN_DATES},
a AS (SELECT p.*, RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date DESC) AS rk
      FROM purchases p JOIN j ON p.customer_id = j.customer_id WHERE p.order_date < j.join_date)
SELECT a.customer_id, m.product_name FROM a JOIN menu m ON a.product_id = m.product_id WHERE a.rk = 1
"""

LOYALTY_PRE_JOIN_TOTALS_SQL = f"""
WITH {_JOIN_DATES}
SELECT p.customer_id, CAST(COUNT(*) AS BIGINT) AS total_item, CAST(SUM(m.price) AS BIGINT) AS total_spend
FROM purchases p JOIN j ON p.customer_id = j.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < j.join_date
GROUP BY p.customer_id
"""

LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS total_point
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL
GROUP BY p.customer_id
"""

LOYALTY_PROMO_POINTS_SQL = f"""
WITH {_JOIN_DATES}
SELECT p.customer_id,
       CAST(SUM(m.price * 10 * CASE
           WHEN p.order_date BETWEEN j.join_date AND j.join_date + 6 THEN 2
           WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS total_point
FROM purchases p JOIN j ON p.customer_id = j.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < j.join_date OR p.order_date BETWEEN j.join_date AND DATE '2021-01-31'
GROUP BY p.customer_id
"""

LOYALTY_MEMBER_RANKING_SQL = f"""
WITH {_JOIN_DATES},
s AS (SELECT p.customer_id, p.order_date, m.product_name, m.price,
             CASE WHEN p.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
      FROM purchases p JOIN menu m ON p.product_id = m.product_id
      LEFT JOIN j ON p.customer_id = j.customer_id
      WHERE p.customer_id IS NOT NULL)
SELECT *, CAST(CASE WHEN member = 'Y'
       THEN DENSE_RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER) AS ranking
FROM s
"""

LOYALTY_DISH_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date, product_id, product_name FROM purchases JOIN menu USING (product_id)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT COUNT(DISTINCT (customer_id, order_date)) AS visits FROM v),
alone AS (SELECT product_id, COUNT(*) AS cnt FROM v GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, a.product_name AS name_a, b.product_name AS name_b, COUNT(*) AS visit_cnt
          FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id GROUP BY ALL)
SELECT pairs.*, CAST(visit_cnt AS DOUBLE) * visits / (CAST(x.cnt AS DOUBLE) * y.cnt) AS lift
FROM pairs JOIN alone x ON x.product_id = product_a JOIN alone y ON y.product_id = product_b, n
"""

LOYALTY_WINBACK_LIST_SQL = f"""
WITH v AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM v),
c AS (SELECT customer_id, COUNT(*) AS visit_cnt, MAX(order_date) AS last_visit, CAST(MAX(gap) AS INTEGER) AS longest_gap,
             CAST((SELECT MAX(order_date) FROM purchases) - MAX(order_date) AS INTEGER) AS days_away FROM g GROUP BY 1),
spend AS ({LOYALTY_TOTAL_SPEND_SQL})
SELECT c.*, total_spend FROM c LEFT JOIN spend USING (customer_id) WHERE visit_cnt >= 2 AND days_away > longest_gap
"""

LOYALTY_MEMBER_MONTHLY_POINTS_SQL = f"""
WITH {_JOIN_DATES}
SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       CAST(SUM(m.price * 10 * CASE WHEN p.order_date BETWEEN j.join_date AND j.join_date + 6 OR m.product_name = 'sushi'
                                    THEN 2 ELSE 1 END) AS BIGINT) AS total_point
FROM purchases p JOIN j ON p.customer_id = j.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL GROUP BY 1, 2
"""
