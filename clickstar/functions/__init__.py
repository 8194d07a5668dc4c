"""Column expressions: times, URLs, agent rules, surrogate keys, JSON types.

Every function here returns a native Spark ``Column`` so it runs inside
whole-stage code generation; none of them calls back into Python per row.
"""

from clickstar.functions.keys import surrogate_key
from clickstar.functions.times import date_key_of, hour_of_day_of, utc_date_of
from clickstar.functions.urls import host_label_of, page_host_of

__all__ = [
    "date_key_of",
    "hour_of_day_of",
    "host_label_of",
    "page_host_of",
    "surrogate_key",
    "utc_date_of",
]
