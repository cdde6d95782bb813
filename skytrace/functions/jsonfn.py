"""Typed access to JSON held in VARIANT columns.

Feed lines are parsed once into a VARIANT; these helpers then tell apart a
key that is absent (SQL NULL), a JSON ``null`` and a value of the wrong JSON
type, which a typed ``from_json`` parse would all collapse into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def json_kind(value) -> Column:
    """JSON type name of a VARIANT value.

    One of ``"null"``, ``"string"``, ``"number"``, ``"boolean"``, ``"object"``
    or ``"array"``; SQL NULL when the value itself is SQL NULL (an absent key).
    """
    v = _col(value)
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s.rlike(_NUMBER_SCHEMA), "number")
            .otherwise("other"))


def is_json_number(value) -> Column:
    v = _col(value)
    return v.isNotNull() & F.schema_of_variant(v).rlike(_NUMBER_SCHEMA)


def is_json_string(value) -> Column:
    v = _col(value)
    return v.isNotNull() & (F.schema_of_variant(v) == "STRING")


def json_number(value) -> Column:
    """The value as DOUBLE when it is a JSON number, else NULL (quoted numbers included)."""
    v = _col(value)
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def json_number_or_text(value) -> Column:
    """As :func:`json_number`, and also the number when the value is a string that holds a JSON number."""
    v = _col(value)
    text = json_string(v)
    quoted = F.when(text.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.coalesce(json_number(v), quoted)


def json_string(value) -> Column:
    """The value as STRING when it is a JSON string, else NULL."""
    v = _col(value)
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))
