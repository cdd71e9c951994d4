"""The cutoff date and prediction horizon shared by the models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28


def last_load_date(raw: DataFrame) -> date:
    """Return the latest ``load_date``, or the Unix epoch date if the input is empty."""
    return raw.agg(F.max("load_date")).first()[0] or date(1970, 1, 1)
