"""Moderators' reviews of accounts: ``review_id``, ``user_id``, ``reviewed_on`` and ``verdict``."""

from pyspark.sql import DataFrame

from zonetrail.operators.rows import greatest_per_group


def get_latest_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Return the latest conclusive verdict per ``user_id`` as a boolean ``automated`` column."""
    conclusive_df = reviews_df.filter(
        "user_id IS NOT NULL AND verdict IN ('automated', 'human')"
    )
    latest_df = greatest_per_group(
        conclusive_df, ["user_id"], ["reviewed_on", "review_id", "verdict"]
    )
    return latest_df.selectExpr("user_id", "verdict = 'automated' AS automated")
