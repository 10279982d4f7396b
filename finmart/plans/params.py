"""Run parameters shared by the jobs.

Reports take a reference date ``as_of`` and loads a run time ``now``. Jobs
read them from the session (``spark.finmart.as_of``, ``spark.finmart.now``)
and fall back to the defaults below, the reporting day the stored tables
describe. Names sort in binary order unless ``spark.finmart.collation`` names one
of Spark's collations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.finmart.as_of"
NOW_CONF = "spark.finmart.now"
COLLATION_CONF = "spark.finmart.collation"
# Reporting day and run time used when the session sets none.
DEFAULT_AS_OF = "2025-07-01"
DEFAULT_NOW = "2025-07-01T00:00:00+00:00"


def as_of(spark: SparkSession) -> dt.date:
    return dt.date.fromisoformat(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF))


def collation(spark: SparkSession) -> str | None:
    return spark.conf.get(COLLATION_CONF, None)


def now(spark: SparkSession) -> dt.datetime:
    value = dt.datetime.fromisoformat(spark.conf.get(NOW_CONF, DEFAULT_NOW))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
