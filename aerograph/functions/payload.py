"""Decoding reading payloads: UTF-8 JSON objects carried as message bytes.

Two decoders, each a single ``from_json`` pass per payload:

* ``typed_reading`` parses under the declared reading schema. It is the
  stream path's decoder and the cheapest: a JSON number fills a double, and
  any other value of a metric (a string such as ``"7.5"``, a JSON ``null``,
  an absent key) leaves it null, which is exactly what the stream needs.
* ``payload_fields`` parses into VARIANT fields, which keep the JSON kind
  of each value. The live path needs that: an absent key becomes 0.0 while a
  JSON ``null`` drops the message, and a numeric string such as ``"7.5"`` is
  parsed, where a typed schema would null all three alike. The variant
  parse accepts the non-standard ``NaN`` token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_FIELDS = ("timestamp", "location", "temperature_c", "humidity",
                  "pressure_mb", "wind_kph", "condition")

PAYLOAD = "_payload"
OBJECT_FLAG = "_is_object"

_SCHEMA = ", ".join(f"`{name}` variant" for name in READING_FIELDS)
# the reading as declared: text fields and double metrics
READING_SCHEMA = ("`timestamp` string, `location` string, `temperature_c` double, `humidity` double, "
                  "`pressure_mb` double, `wind_kph` double, `condition` string")
_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so derived columns are computed once.

    Catalyst pushes a filter below the projection that defines the columns
    it tests and substitutes their definitions, which would parse each
    payload again for every reference. A filter cannot move below a
    generator whose output it reads, so after this the parse runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


# put after a text inside an array, this object comes out as the second element only if the text is one value
END_MARK = '{"_end":true}'


def framed_as_object(text: Column) -> Column:
    """Valid UTF-8 text that begins and ends like an object."""
    return text.isNotNull() & F.is_valid_utf8(text) & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")


def between_brackets(text: Column) -> Column:
    """An array of the text and the end mark.

    A parser stops at the end of the first value and passes over what follows. Text after the object, even a closing
    bracket, thus keeps the mark from being the second and last element.
    """
    return F.concat(F.lit("["), text, F.lit(f",{END_MARK}]"))


def one_object(text: Column, schema: str) -> Column:
    """The text parsed under ``schema`` if it is exactly one JSON object, else null."""
    parsed = F.from_json(between_brackets(text), f"array<struct<{schema}, `_end` boolean>>", {"allowSingleQuotes": "false"})
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))["_end"]
    return F.when(framed_as_object(text) & whole, F.get(parsed, F.lit(0)))


def typed_reading(text: Column) -> Column:
    """The reading struct under the declared schema, one typed parse.

    A JSON number fills a double; any string (even ``"7.5"``) leaves it null
    while the other fields keep their values. Text that is not one object
    gives all nulls.
    """
    return one_object(text, READING_SCHEMA)


def json_object_check(text: Column) -> Column:
    """True when the text is one syntactically valid JSON object (one cheap parse)."""
    return one_object(text, "`timestamp` string").isNotNull()


def with_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed payload struct and a flag telling whether it is one JSON object.

    A payload is an object when its bytes are valid UTF-8, it parses without
    error and the text is one ``{...}`` with nothing but white space around it.
    """
    text = F.col(value).cast("string")
    return df.withColumn(PAYLOAD, one_object(text, _SCHEMA)).withColumn(OBJECT_FLAG, F.col(PAYLOAD).isNotNull())


def kind_column(name: str) -> str:
    return f"_kind_{name}"


def text_column(name: str) -> str:
    return f"_text_{name}"


def payload_fields(df: DataFrame, keep=("partition", "offset", "timestamp"), value: str = "value") -> DataFrame:
    """The kept columns, the object flag, and per reading field its JSON kind and text.

    ``_kind_<field>`` is null when the key is absent (or the payload is no
    object), ``VOID`` for a JSON null, ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``BOOLEAN``, ``OBJECT<...>`` or ``ARRAY<...>`` otherwise;
    ``_text_<field>`` is a string's decoded content or a number's digits.
    The variant is read once per field; later expressions use plain columns.
    """
    parsed = with_payload(df.select(*keep, value), value)
    columns = [F.col(c) for c in keep] + [F.col(OBJECT_FLAG)]
    for name in READING_FIELDS:
        node = F.when(F.col(OBJECT_FLAG), F.col(PAYLOAD)[name])
        columns.append(F.schema_of_variant(node).alias(kind_column(name)))
        columns.append(F.try_variant_get(node, "$", "string").alias(text_column(name)))
    return fence(parsed.select(*columns))


def present(name: str) -> Column:
    """True when the object has the key, whatever its value (JSON null included)."""
    return F.col(kind_column(name)).isNotNull()


def kind(name: str) -> Column:
    return F.col(kind_column(name))


def is_json_null(name: str) -> Column:
    return kind(name) == "VOID"


def is_string(name: str) -> Column:
    return kind(name) == "STRING"


def is_number(name: str) -> Column:
    k = kind(name)
    return k.isin(*_NUMERIC_KINDS) | k.startswith("DECIMAL")


def text(name: str) -> Column:
    """Text of a scalar field: a string's decoded content, a number's digits; null for JSON null."""
    return F.col(text_column(name))


def number(name: str) -> Column:
    """Double of a JSON number (NaN included); null for anything else.

    The number's own digits are parsed, so the double is the correctly
    rounded value of the text in the payload.
    """
    return F.when(is_number(name), text(name).try_cast("double"))
