"""Column expressions over event columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three event types of the shop, compared exactly (case and spaces count).
CLICKS, CARTS, ORDERS = "clicks", "carts", "orders"
EVENT_TYPES = (CLICKS, CARTS, ORDERS)

# Co-visitation weight of a pair by the second event's type (other types add 0).
CARTS_ORDERS_TYPE_WEIGHTS = {"clicks": 1, "carts": 6, "orders": 3}

# Weight of a ground-truth event in type-weighted recall (any other type: 0.1).
RECALL_TYPE_WEIGHTS = {"clicks": 0.1, "carts": 0.3, "orders": 0.6}
RECALL_DEFAULT_WEIGHT = 0.1

DAY_MS = 86_400_000
TWO_WEEKS_MS = 14 * DAY_MS
WEEK_MS = 7 * DAY_MS
SESSION_TTL_MS = 30 * 60 * 1000


def is_type(type_col: str | Column, value: str) -> Column:
    """True where the type equals ``value`` exactly; false (not null) for null types."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(col == F.lit(value), F.lit(False))


def count_type(type_col: str | Column, value: str) -> Column:
    """Number of rows whose type equals ``value`` exactly."""
    return F.count_if(is_type(type_col, value))


def type_weight(type_col: str | Column, weights: dict, default) -> Column:
    """Look a type up in a literal weight map; unknown and null types give ``default``."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = None
    for name, weight in weights.items():
        cond = col == F.lit(name)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(default))


def event_time(ts_col: str | Column = "ts") -> Column:
    """Epoch milliseconds to a timestamp (UTC instant)."""
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.timestamp_millis(col)


def epoch_millis(ts_col: str | Column) -> Column:
    """Timestamp to epoch milliseconds, microseconds truncated."""
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.unix_millis(col)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
