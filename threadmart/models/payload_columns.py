"""User-defined silver columns extracted from each post's JSON payload in a listing."""

import re
from dataclasses import dataclass

from pyspark.sql.types import StructType

from threadmart.functions import json_sql
from threadmart.functions.times import EPOCH_RANGE

_PATH_PATTERN = re.compile(r"\w+(\.\w+|\[\d+\])*")
_PATH_METADATA_KEY = "payload_path"


def _timestamp_sql(value: str) -> str:
    range_checked_sql = (
        "if(seconds BETWEEN {} AND {}, timestamp_seconds(seconds), NULL)".format(
            *EPOCH_RANGE
        )
    )
    return json_sql.let(
        "seconds", json_sql.whole_number(value, quoted=False), range_checked_sql
    )


# Maps each column type to a builder for the SQL that reads a JSON value of the matching type.
_READERS = {
    "string": json_sql.string_content,
    "bigint": lambda value: json_sql.whole_number(value, quoted=False),
    "double": lambda value: f"CAST({json_sql.number_text(value)} AS double)",
    "boolean": lambda value: f"if(schema_of_variant({value}) = 'BOOLEAN', CAST({value} AS boolean), NULL)",
    "timestamp": _timestamp_sql,
}


@dataclass(frozen=True)
class PayloadColumn:
    """A column extracted from a JSON ``path`` such as ``preview.images[0].url``.

    A 'timestamp' is parsed from integer epoch seconds. A value that does not match ``type``
    becomes null and never causes the post to be rejected.
    """

    name: str
    path: str
    type: str = "string"

    def __post_init__(self) -> None:
        if not (
            re.fullmatch("[a-z][a-z0-9_]*", self.name)
            and _PATH_PATTERN.fullmatch(self.path)
            and self.type in _READERS
        ):
            raise ValueError(
                f"{self} needs a lower-case name, a path of keys and indexes, and one of {list(_READERS)}"
            )

    def sql(self, payload: str) -> str:
        """Return SQL that extracts this column from a post's ``payload``, a variant with boxed numbers."""
        return _READERS[self.type](json_sql.at(payload, f".{self.path}"))

    def metadata(self) -> dict[str, str]:
        """Return the column metadata needed to recover this definition from a table's schema."""
        return {_PATH_METADATA_KEY: self.path}


def get_payload_columns(schema: StructType) -> tuple[PayloadColumn, ...]:
    return tuple(
        PayloadColumn(
            field.name,
            field.metadata[_PATH_METADATA_KEY],
            field.dataType.simpleString(),
        )
        for field in schema
        if _PATH_METADATA_KEY in field.metadata
    )
