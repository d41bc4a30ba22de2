"""tillroll: customer and operations analytics as Spark DataFrame jobs.

Four domains share one toolkit:

* loyalty     - restaurant purchases, members and points
* delivery    - pizza orders, couriers, ingredients, pricing and ratings
* subscriptions - a plan change log, billing and customer KPIs
* bank        - node allocations and a transaction ledger

``tillroll.plans`` holds the DataFrame-in, DataFrame-out logic; ``tillroll.jobs``
wires each analysis to tables read from a folder of Parquet files.
"""

__version__ = "0.1.0"
