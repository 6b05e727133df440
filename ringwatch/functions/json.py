"""JSON payload helpers built on Spark's VARIANT type.

Payloads arrive as bytes.  ``payload_text`` decodes them, ``parse_payload``
turns text into a VARIANT (null when it is not JSON) and the ``*_text``
helpers read one key with the conventions the jobs share: a JSON string is
kept unchanged, a number or boolean becomes its text, and missing keys,
JSON nulls, objects and arrays are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Spark's setting to accept objects with a repeated key, whose last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Stands after a payload when it is parsed; text that no payload holds.
_END = "end of payload 8c1f5e0b"


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def payload_text(value: Column) -> Column:
    """Bytes decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def parse_payload(text: Column) -> Column:
    """VARIANT of a JSON document, or null when the text is not JSON.

    The parser ignores what follows a complete document.  So the text is
    parsed as the first of two elements of an array, and it is JSON only if
    the second one is there.  A repeated key is accepted in any session.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set(REPEATED_KEYS, "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{_END}"]')))
    ended = F.try_variant_get(both, "$[1]", "string") == _END
    return F.when(ended, F.variant_get(both, "$[0]", "variant"))


def json_type(doc: Column) -> Column:
    """Type name of a VARIANT: OBJECT, ARRAY, STRING, VOID (JSON null), BIGINT, DECIMAL, ..."""
    schema = F.schema_of_variant(doc)
    return F.substring_index(F.substring_index(schema, "<", 1), "(", 1)


def is_object(doc: Column) -> Column:
    return json_type(doc) == F.lit("OBJECT")


def is_object_text(text: Column) -> Column:
    """For text that parses as JSON: whether the document is an object.

    Reads only the first non-blank character, instead of walking the whole
    parsed document.
    """
    return F.ltrim(text, F.lit(" \t\n\r")).startswith("{")


def member(doc: Column, key: str) -> Column:
    """The VARIANT held under ``key`` (SQL null when the key is missing)."""
    return F.variant_get(doc, _path(key), "variant")


def has_key(doc: Column, key: str) -> Column:
    """True when the object has the key, even if its value is JSON null."""
    return member(doc, key).isNotNull()


def scalar_text(node: Column) -> Column:
    """Text of a JSON scalar; null for missing, JSON null, objects and arrays."""
    kind = json_type(node)
    return F.when(kind.isin("OBJECT", "ARRAY", "VOID"), F.lit(None).cast("string")) \
        .otherwise(F.variant_get(node, "$", "string"))


def text_or_null_word(node: Column) -> Column:
    """Text of a JSON value where JSON null reads as the word ``null``.

    A missing key stays SQL null; objects and arrays give their JSON text.
    """
    return F.when(node.isNull(), F.lit(None).cast("string")) \
        .when(F.is_variant_null(node), F.lit("null")) \
        .otherwise(F.variant_get(node, "$", "string"))


def integer_or_null(node: Column, target: str = "int") -> Column:
    """A JSON integer, or a string of an optional sign and digits, in range."""
    text = scalar_text(node)
    kind = json_type(node)
    ok = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
          | ((kind == "STRING") & text.rlike(r"^[+-]?[0-9]+$")))
    return F.when(ok, text.try_cast(target)).otherwise(F.lit(None).cast(target))


def string_array(node: Column) -> Column:
    """Elements of a JSON array as text (null -> 'null', objects/arrays -> '').

    Anything that is not an array gives an empty array; never null.
    """
    items = F.try_variant_get(node, "$", "array<variant>")
    as_text = F.transform(
        items,
        lambda e: F.when(F.is_variant_null(e), F.lit("null"))
        .when(json_type(e).isin("OBJECT", "ARRAY"), F.lit(""))
        .otherwise(F.variant_get(e, "$", "string")),
    )
    return F.coalesce(as_text, F.array().cast("array<string>"))


def compact_json(text: Column) -> Column:
    """Compact form of a JSON document, keys in their original order.

    The document is wrapped in an array so scalars and null keep their JSON
    spelling, then the brackets are removed again.
    """
    wrapped = F.get_json_object(F.concat(F.lit("["), text, F.lit("]")), "$")
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def to_compact_json(struct_col: Column) -> Column:
    """``to_json`` keeping null fields, so every message has every key."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})
