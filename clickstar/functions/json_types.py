"""JSON type of a message field, for data-quality checks.

Decoding into the event schema turns numbers and objects in text fields into
text, which hides the producer's mistakes.  Parsing the message as a VARIANT
keeps each value's JSON type, so type checks stay inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# JSON as the standard has it: double quotes only, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def followed_by_an_object(text: Column) -> Column:
    """An array of ``text`` and one more object; it has two elements only if ``text`` is a single JSON value."""
    return F.concat(F.lit("["), text, F.lit(',{"id":"end"}]'))


def field_types_of(text: Column | str, fields: list[str]) -> Column:
    """A struct with the JSON type name of each top-level field of a message.

    ``VOID`` is a JSON null.  NULL means that the key is absent, or that its
    value is an object that repeats a key.  Of a repeated top-level key the
    last value counts, as in decoding.
    """
    values = F.from_json(text, ", ".join(f"`{f}` variant" for f in fields), {"allowSingleQuotes": "false"})
    return F.transform(F.array(values), lambda v: F.struct(*[F.schema_of_variant(v[f]).alias(f) for f in fields]))[0]


def is_json_string(text: Column | str, field: Column, value: Column) -> Column:
    """Whether the decoded ``value`` of ``field`` was a JSON string in the message.

    A message that repeats a key has no VARIANT; there a value that looks like
    an array or an object is taken for one.
    """
    values = F.try_parse_json(text).cast("map<string,variant>")
    return F.coalesce(F.schema_of_variant(values[field]) == "STRING", ~value.rlike(r"^[\[{]"))


# How the escape of a character beyond U+FFFF begins.
ASTRAL_ESCAPE = "\\uD"

# The text is rewritten as the hex of its UTF-16 code units, where each
# character is four hex digits and the escape backslash-u D83D is the hex of
# six characters.  HEX_UNIT is one escaped hex digit (0-9 or A-F) in that form.
_HEX_UNIT = r"00(?:3[0-9]|4[1-6])"
_HIGH = rf"0044(?:0038|0039|0041|0042){_HEX_UNIT}{_HEX_UNIT}"
_LOW = rf"0044(?:0043|0044|0045|0046){_HEX_UNIT}{_HEX_UNIT}"
# An escaped surrogate pair, whole characters only (\G and the lazy prefix of
# whole units keep matches aligned), after an even number of backslashes; it is
# wrapped in X ... Y with the escape backslashes and u's dropped.
_EVEN_BACKSLASHES = r"(?=005C0075)(?<=(?<!005C)(?:005C005C){0,100})"
_MARK_PAIR = rf"\G((?:[0-9A-F]{{4}})*?){_EVEN_BACKSLASHES}005C0075({_HIGH})005C0075({_LOW})"
_IN_PAIR = r"(?<=X(?:[0-9A-F_]{{4}}){{0,7}}){unit}(?=(?:[0-9A-F_]{{4}}){{0,7}}Y)"


def restore_astral_characters(text: Column | str) -> Column:
    """Write escaped characters beyond U+FFFF (emoji) back as themselves.

    When a text field holds a nested JSON value, the decoder re-writes it as
    compact JSON and escapes such characters as a surrogate pair
    (backslash-u D83D backslash-u DE00); every other character is kept as is.
    The rare value with such an escape is turned into the hex of its UTF-16
    code units, each escaped pair becomes the two code units it names, and
    the hex is decoded back.  Every step is a native string function, so the
    projection stays in generated code; other values cost one substring test.
    """
    col = F.col(text) if isinstance(text, str) else text
    units = F.hex(F.encode(col, "UTF-16BE"))
    marked = F.regexp_replace(units, _MARK_PAIR, "$1X$2$3Y")
    # Inside X ... Y every escaped digit (0030-0039, 0041-0046) becomes the
    # digit itself, padded with '_' so the four-character grid is kept.
    marked = F.regexp_replace(marked, _IN_PAIR.format(unit="003([0-9])"), "___$1")
    for letter, code in zip("ABCDEF", "123456"):
        marked = F.regexp_replace(marked, _IN_PAIR.format(unit=f"004{code}"), f"___{letter}")
    restored = F.decode(F.unhex(F.regexp_replace(marked, "X|Y|_", "")), "UTF-16BE")
    return F.when(col.contains(ASTRAL_ESCAPE), restored).otherwise(col)
