"""Training-data preparation: filters, near-duplicate search, scoring and token output.

Each module holds one operator that takes and returns DataFrames; ``jobs`` wires
them to the tables of a data folder. Python workers receive the functions of this
package by value, so executors need its libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
