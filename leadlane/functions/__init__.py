"""Column expressions used by the jobs; all are native Spark SQL functions."""
from leadlane.functions.parsing import parse_day_first_date, parse_plain_decimal, strip_ws
from leadlane.functions.stats import most_frequent

__all__ = [
    "most_frequent",
    "parse_day_first_date",
    "parse_plain_decimal",
    "strip_ws",
]
