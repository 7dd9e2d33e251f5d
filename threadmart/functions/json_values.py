"""Strict JSON parsing and serialization that preserve number formatting. ``text`` arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmart.functions import json_sql

# Writer options for ISO 8601 timestamps in UTC with microsecond precision.
ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Maps ``schema_of_variant`` type prefixes to JSON type names.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}

_ESCAPED_NON_ASCII = r"\\u(?!00[0-7])"


def parse(text: str) -> Column:
    """Parse ``text`` as a variant for use with ``at``; null unless it is exactly one JSON value."""
    return F.expr(json_sql.parse(text))


def is_valid(text: str) -> Column:
    return parse(text).isNotNull()


def at(document: Column | str, path: str = "", as_type: str = "variant") -> Column:
    """Extract the value at a path such as ``.data.children``; null if it is missing or cannot be cast."""
    return F.try_variant_get(document, "$" + path, as_type)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'object' or 'array'; SQL null for a missing value."""
    type_names = F.create_map(
        *[F.lit(part) for entry in _JSON_TYPES.items() for part in entry]
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 3))


def string_content(value: Column) -> Column:
    """Extract a JSON string's content; null for other types, since only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def extract_fields_as_text(text: str, *keys: str) -> Column:
    """Extract an object's fields into a struct of JSON text, preserving number formatting. Strings are unquoted."""
    fields_sql = json_sql.parse_object(
        "boxed", ", ".join(f"{key}: string" for key in keys)
    )
    unboxed_sql = ", ".join(
        f"'{key}', {json_sql.unbox_numbers(f'members.{key}')}" for key in keys
    )
    parsed_sql = json_sql.let("boxed", json_sql.box_numbers(text), fields_sql)
    return F.expr(json_sql.let("members", parsed_sql, f"named_struct({unboxed_sql})"))


def json_literal(value: Column | str) -> Column:
    """Serialize a string or timestamp column as a quoted, escaped JSON literal, or ``null``."""
    return F.btrim(F.to_json(F.array(value), ISO_TIMESTAMP_OPTIONS), F.lit("[]"))


def nested_json(text: str) -> Column:
    """Format JSON text for embedding in a single-line document; invalid JSON becomes a JSON string.

    The source formatting is preserved unless it contains escaped non-ASCII characters, which are unescaped.
    """
    source = F.col(text)
    reserialized_sql = f"to_json({json_sql.parse(text, boxed=True)})"
    return (
        F.when(~is_valid(text), json_literal(text))
        .when(
            source.contains("\\u") & source.rlike(_ESCAPED_NON_ASCII),
            F.expr(json_sql.unbox_numbers(reserialized_sql)),
        )
        .otherwise(
            F.replace(
                F.replace(source, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
            )
        )
    )


def array_length(document: Column | str, path: str) -> Column:
    """Return the length of the array at ``path``, or null if there is no array."""
    return F.array_size(at(document, path, "array<struct<>>")).cast("long")
