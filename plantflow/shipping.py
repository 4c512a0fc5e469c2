"""Making this package usable by Python workers.

Functions that run on executors refer to ``plantflow``.  Pickling them by
value sends the code they need along with each task, so nothing has to be
installed, copied to a shared folder or added to the context.
"""

from __future__ import annotations

import plantflow
from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_package(spark: SparkSession) -> None:
    """Lets tasks started from this process carry the package's functions."""
    cloudpickle.register_pickle_by_value(plantflow)
