"""Timestamp helpers. Input timestamps have no time zone and must not acquire one implicitly."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal; a plain literal would shift with the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
