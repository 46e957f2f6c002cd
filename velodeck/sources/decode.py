"""Strict decoding of JSON observations.

Text is parsed into Spark's VARIANT type (``try_parse_json``), whose values keep their
JSON types, so a count written as ``"3"``, a fractional count or a boolean written as
text is detected exactly; ``from_json`` alone would cast or null such fields silently.
Typed values are read either from the variant (``observation_fields``, used for array
elements) or, for whole texts, by ``from_json`` once the types are known to be right.
Unknown fields are ignored; missing fields and JSON ``null`` become SQL null.

Every function here returns column expressions, so decoding runs in the JVM inside
whole-stage code generation, on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kind expected of each observation field, in column order.
FIELD_KINDS = [
    ("number", "int"),
    ("contract_name", "string"),
    ("name", "string"),
    ("address", "string"),
    ("banking", "boolean"),
    ("bonus", "boolean"),
    ("bike_stands", "int"),
    ("available_bike_stands", "int"),
    ("available_bikes", "int"),
    ("status", "string"),
    ("last_update", "long"),
    ("position", "position"),
    ("collected_at", "long"),
]

_SQL_TYPES = {"int": "int", "long": "bigint", "string": "string", "boolean": "boolean", "double": "double"}

# Reasons a text cannot become an observation, in the order they are tested.
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_TYPE = "bad_type"
NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"

_SPACE = " \t\n\r\f\u000b"


def _kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``BIGINT``, ``STRING``, ``VOID``...), null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _kind_ok(k: Column, kind: str) -> Column:
    if kind in ("int", "long"):
        return k == F.lit("BIGINT")
    if kind == "double":
        return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    if kind == "string":
        return k == F.lit("STRING")
    if kind == "boolean":
        return k == F.lit("BOOLEAN")
    raise ValueError(kind)


def _absent(k: Column) -> Column:
    return k.isNull() | (k == F.lit("VOID"))


def kind_columns(v: Column, kinds=FIELD_KINDS) -> list[Column]:
    """The JSON type of every field of ``v`` (and of ``position.lat``/``lng``), as columns.

    Computing each type once, in a projection of its own, keeps the later checks from
    re-deriving it for every comparison.
    """
    out = []
    for name, kind in kinds:
        out.append(_kind(v, f"$.{name}").alias(f"_k_{name}"))
        if kind == "position":
            out.append(_kind(v, f"$.{name}.lat").alias(f"_k_{name}_lat"))
            out.append(_kind(v, f"$.{name}.lng").alias(f"_k_{name}_lng"))
    return out


def _field_ok(v: Column, name: str, kind: str) -> Column:
    k = F.col(f"_k_{name}")
    if kind == "position":
        inner = [F.col(f"_k_{name}_{c}") for c in ("lat", "lng")]
        inner_ok = [_absent(i) | _kind_ok(i, "double") for i in inner]
        return _absent(k) | (k.startswith("OBJECT") & inner_ok[0] & inner_ok[1])
    ok = _kind_ok(k, kind)
    if kind == "int":
        ok = ok & F.try_variant_get(v, f"$.{name}", "int").isNotNull()
    return _absent(k) | ok


def fields_ok(v: Column, kinds=FIELD_KINDS) -> Column:
    """Every present field of the object ``v`` has the right JSON type.

    Reads the ``_k_*`` columns of ``kind_columns``, which must be in scope.
    """
    return reduce(lambda a, b: a & b, [_field_ok(v, n, k) for n, k in kinds])


def is_object(v: Column) -> Column:
    """The variant holds a JSON object (text inputs test their first character instead)."""
    return F.schema_of_variant(v).startswith("OBJECT")


def _value(v: Column, name: str, kind: str) -> Column:
    path = f"$.{name}"
    if kind == "position":
        inner = F.variant_get(v, path, "variant")
        pos = F.struct(
            F.try_variant_get(inner, "$.lat", "double").alias("lat"),
            F.try_variant_get(inner, "$.lng", "double").alias("lng"),
        )
        return F.when(F.schema_of_variant(inner).startswith("OBJECT"), pos).alias(name)
    return F.try_variant_get(v, path, _SQL_TYPES[kind]).alias(name)


def observation_fields(v: Column, kinds=FIELD_KINDS) -> list[Column]:
    """The typed observation columns read from a decoded object."""
    return [_value(v, n, k) for n, k in kinds]


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(_SPACE))


def parse(text: Column) -> Column:
    """The JSON value of a text, as a variant; null unless the text is exactly one valid value.

    The parser stops after the first value, so text behind it would go unseen. The text is
    therefore parsed as the first element of a list whose second is the text's own digest: if
    anything follows the value, the list is broken or the digest is not in its place.
    """
    t = trimmed(text)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), F.md5(t), F.lit('"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == F.md5(t)
    return F.when(alone, F.variant_get(pair, "$[0]", "variant"))


def text_reason(text: Column, v: Column, kinds=FIELD_KINDS) -> Column:
    """Why a text is not an observation (null when it is one). ``v`` is ``parse(text)``."""
    t = trimmed(text)
    return (
        F.when(text.isNull() | (t == F.lit("")), F.lit(BLANK))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(~t.startswith("{"), F.lit(NOT_OBJECT))
        .when(~fields_ok(v, kinds), F.lit(BAD_TYPE))
    )


def message_reason(value: Column, v: Column, kinds=FIELD_KINDS) -> Column:
    """Why a binary topic value is not an observation (null when it is one)."""
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
        .when(v.isNull(), F.lit(MALFORMED))
        .when(~trimmed(text).startswith("{"), F.lit(NOT_OBJECT))
        .when(~fields_ok(v, kinds), F.lit(BAD_TYPE))
    )
