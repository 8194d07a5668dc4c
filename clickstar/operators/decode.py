"""Decode broker records into click events; set aside what cannot be decoded.

A record is accepted when its value is one JSON object and at least one of the
14 event fields decodes to a non-NULL value.  Everything else - NULL or empty
values, malformed or truncated text, arrays, scalars, ``{}`` or objects with
only unknown or wrongly cased keys - goes to the quarantine with its raw text,
so the two outputs together account for every record.

``from_json`` in its permissive mode gives an all-NULL struct for all of the
rejected shapes, keeps a row whose ``time_stamp`` is quoted or fractional (that
field alone becomes NULL), and writes nested values of text fields as compact
JSON, which is how ``option`` keeps its list.  Its writer escapes characters
beyond U+FFFF there; they are written back as themselves.  The text of a JSON
string is never changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.json_types import ASTRAL_ESCAPE, STRICT_JSON, followed_by_an_object, is_json_string, restore_astral_characters
from clickstar.schema import EVENT_FIELDS, EVENT_SCHEMA

RAW_TEXT = "raw_text"
ACCEPTED = "_accepted"
MESSAGE = "_message"


def parse_records(records: DataFrame) -> DataFrame:
    """Add the raw text, the 14 decoded fields and the accepted flag.

    The message is parsed as the first of exactly two elements of an array; the
    second is added here.  A bracket, a second object or any other text after
    the object ends the array early or makes it longer.  The message is parsed exactly once per
    record.  The message and its fields come out of a one-element ``inline`` each, so that filters on them stay above the parse: a
    filter pushed below a projection would copy ``from_json`` into the
    condition once per referenced field.
    """
    text = records.withColumn(RAW_TEXT, F.col("value").cast("string"))
    message = F.from_json(followed_by_an_object(F.col(RAW_TEXT)), T.ArrayType(EVENT_SCHEMA), STRICT_JSON)
    parsed = text.select("*", F.inline(F.array(F.struct(message.alias(MESSAGE)))))
    event = F.when(F.size(MESSAGE) == 2, F.get(MESSAGE, F.lit(0)))
    event = F.when(_may_hold_astral_characters(F.col("value")), _with_raw_nested_text(event)).otherwise(event)
    parsed = parsed.select("*", F.inline(F.array(event))).drop(MESSAGE)
    return parsed.withColumn(ACCEPTED, _any_field_set())


def _may_hold_astral_characters(value: Column) -> Column:
    """Whether the bytes of a message hold a character beyond U+FFFF, as itself or escaped.

    Few messages do, and only their nested values need a closer look.
    """
    signs = [b"\\uD", b"\\ud", *(bytes([first]) for first in range(0xF0, 0xF5))]
    return reduce(Column.__or__, [F.contains(value, F.lit(sign)) for sign in signs])


def _any_field_set() -> Column:
    return reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in EVENT_FIELDS])


TEXT_FIELDS = [f.name for f in EVENT_SCHEMA if f.dataType == T.StringType()]


def _raw_nested_text(field: Column) -> Column:
    """The text of a (name, value) pair; in a nested value, characters beyond U+FFFF as themselves."""
    nested = field["value"].contains(ASTRAL_ESCAPE) & ~is_json_string(F.col(RAW_TEXT), field["name"], field["value"])
    return F.when(nested, restore_astral_characters(field["value"])).otherwise(field["value"])


def _with_raw_nested_text(event: Column) -> Column:
    """The decoded event with non-ASCII text kept raw in nested values."""
    pairs = [F.struct(F.lit(f).alias("name"), event[f].alias("value")) for f in TEXT_FIELDS]
    texts = F.transform(F.array(*pairs), _raw_nested_text)
    # The texts pass through a lambda, which names them once instead of once per field.
    repaired = F.transform(
        F.array(texts),
        lambda t: F.struct(*[(t[TEXT_FIELDS.index(f)] if f in TEXT_FIELDS else event[f]).alias(f) for f in EVENT_FIELDS]),
    )
    return F.when(event.isNotNull(), repaired[0])


def accepted_events(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Accepted records: ``keep`` columns followed by the 14 event fields."""
    return parsed.where(F.col(ACCEPTED)).select(*keep, *EVENT_FIELDS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records that do not decode, with their raw UTF-8 text."""
    return parsed.where(~F.col(ACCEPTED)).select("partition", "offset", "timestamp", RAW_TEXT)


def decode_events(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per accepted record: ``keep`` columns and the 14 typed fields."""
    return accepted_events(parse_records(records), keep)


def quarantine_bad_messages(records: DataFrame) -> DataFrame:
    """One row per rejected record: partition, offset, timestamp, raw_text."""
    return rejected_records(parse_records(records))
