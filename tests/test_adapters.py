"""Classic-layout tables run through the same analyses after conforming.

All rows are made up for the test, in the narrower classic shapes.
"""

import datetime as dt

from tillroll.plans import loyalty
from tillroll.sources.adapters import conform, purchases_from_sales


def test_sales_and_menu_in_classic_shape(spark):
    sales = spark.createDataFrame(
        [("K1", dt.date(2022, 5, 3), 21), ("K1", dt.date(2022, 5, 9), 22), ("K2", dt.date(2022, 5, 4), 22)],
        "customer_id string, order_date date, product_id int",
    )
    menu = spark.createDataFrame([(21, "pho", 13), (22, "tofu", 6)], "product_id int, product_name string, price int")
    spend = dict(tuple(r) for r in loyalty.total_spend(purchases_from_sales(sales), conform(menu, "menu")).collect())
    assert spend == {"K1": 19, "K2": 6}
