"""Strict numeric parsing for hand-edited zone lists. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_id(column: str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Return null for any other input."""
    return expr(
        f"if(string({column}) RLIKE r'{_INTEGER_PATTERN}', try_cast({column} AS BIGINT), NULL)"
    )


def parse_coordinate(column: str, limit: float) -> Column:
    """Parse a number with a decimal point or comma. Return null if malformed or outside ``[-limit, limit]``."""
    normalized_sql = f"replace(trim(string({column})), ',', '.')"
    value_sql = f"try_cast({normalized_sql} AS DOUBLE)"
    return expr(
        f"if({normalized_sql} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value_sql}) <= {limit}d, {value_sql}, NULL)"
    )
