"""Local day and hour of an event, read from the shop's wall-clock text.

The shop writes ``local_time`` as ``yyyy-MM-dd HH:mm:ss`` without a zone, but
messages also carry a ``T`` separator, one-digit hours, bare dates, hour 24,
empty text or ``N/A``.  The day comes from the text only (never from the epoch
``time_stamp``), so a late event keeps its own day.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.sqltext import sql_string

# yyyy, yyyy-m[m] or yyyy-m[m]-d[d], optionally followed by ' ' or 'T' and
# anything else; surrounding white space is ignored.
_DATE_PREFIX = r"(?s)^\s*(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[ T].*)?\s*$"


def date_key_of(local_time: Column | str) -> Column:
    """The calendar date ``local_time`` begins with, or NULL.

    Missing month or day count as 1; an impossible date (Feb 30), other text,
    ``''`` and NULL give NULL.  An hour of 24 still yields its date.
    """
    text = F.col(local_time) if isinstance(local_time, str) else local_time
    prefix = F.regexp_extract(text, _DATE_PREFIX, 1)
    return prefix.try_cast("date")


# A date, optionally followed by ' ' or 'T' and H[H]:mm:ss (a fraction and a
# zone suffix allowed); surrounding white space is ignored.
_DATE_TIME = (
    r"(?s)^\s*\d{4}(?:-\d{1,2}(?:-\d{1,2}"
    r"(?:[ T]\d{1,2}:\d{2}:\d{2}(?:\.\d+)?\s*(?:Z|UTC|GMT|[+-]\d{2}(?::?\d{2})?)?)?)?)?\s*$"
)


def hour_of_day_of(local_time: Column | str) -> Column:
    """The wall-clock hour (0-23) written in ``local_time``, or NULL.

    The text is read as a timestamp without zone, so a zone suffix is ignored
    and no daylight-saving shift applies; a bare date gives hour 0.  Text in
    another shape (a time without seconds, an hour alone, trailing words)
    gives NULL, as do an hour above 23 and an impossible date or time.
    """
    text = F.col(local_time) if isinstance(local_time, str) else local_time
    return F.when(text.rlike(_DATE_TIME), F.hour(text.try_cast("timestamp_ntz"))).cast("int")


def register_hour_of_day(spark: SparkSession) -> None:
    """Offer ``hour_of_day(text)`` to SQL statements: the hour written in a local time, or NULL."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hour_of_day(local_time STRING) RETURNS INT RETURN "
        f"CASE WHEN local_time RLIKE {sql_string(_DATE_TIME)} THEN hour(try_cast(local_time AS timestamp_ntz)) END"
    )


def utc_date_of(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))
