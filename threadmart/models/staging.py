"""Staging layer: bronze listings flattened into one typed row per observation of a post.

Parsing is the warehouse's most expensive step, so a fast path reads each page with the expected schema.
If the page does not match that schema, or the fast path may have altered a value, it is parsed again
with its JSON types and numeric literals preserved, and cast field by field.

The rules are SQL strings so that the jobs and the published view can share them.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import json_sql, json_values
from threadmart.functions.text import trim_to_null_sql
from threadmart.functions.times import EPOCH_RANGE
from threadmart.models.payload_columns import PayloadColumn
from threadmart.operators.joins import spread
from threadmart.sources.inputs import read_posts_raw
from threadmart.sources.listings import CHILDREN_PATH, SITE

VIEW = "stg_posts"

ENVELOPE_COLUMNS = ("run_id", "ingested_at", "source", "community")
STAGED_COLUMNS = (
    *ENVELOPE_COLUMNS,
    "post_id",
    "title",
    "selftext",
    "score",
    "num_comments",
    "author",
    "permalink",
    "post_url",
    "is_self",
    "created_ts",
)

# Maps each text column to its JSON key in a listing. Requesting fewer columns speeds up parsing.
TEXT_KEYS = {
    "post_id": "id",
    "title": "title",
    "selftext": "selftext",
    "author": "author",
    "permalink": "permalink",
    "url": "url",
}
ALL_TEXT_FIELDS = tuple(TEXT_KEYS)
ID_ONLY = ("post_id",)

# JSON keys that need a cast, with their expected types on a regular page.
TYPED_KEYS = {
    "score": "bigint",
    "num_comments": "bigint",
    "is_self": "boolean",
    "created_utc": "double",
}

# Maps each cleaned column to its (source column, SQL expression).
CLEANING_RULES = {
    "community": ("community", "lower(community)"),
    "title": ("title", trim_to_null_sql("title")),
    "selftext": ("selftext", trim_to_null_sql("selftext")),
    # Downstream consumers expect the prefix even if the URL is already absolute.
    "post_url": ("url", f"concat('{SITE}', url)"),
}

UNCASTABLE_MESSAGE = "Uncastable value in envelope"
_EMPTY_CAST_ERRORS_SQL = (
    "CAST(array() AS array<struct<field: string, raw_value: string>>)"
)
_IN_EPOCH_RANGE = "BETWEEN {} AND {}".format(*EPOCH_RANGE)


def _named_struct_sql(**fields: str) -> str:
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )


def _post(texts: dict[str, str], typed_struct: str, cast_errors: str) -> str:
    """Build the SQL for a post struct. ``typed_struct`` holds the values of ``TYPED_KEYS``."""
    values = {
        key: f"{typed_struct}.{key}" for key in ("score", "num_comments", "is_self")
    }
    return _named_struct_sql(
        **texts,
        **values,
        created_ts=f"timestamp_seconds(bigint({typed_struct}.created_utc))",
        faults=cast_errors,
    )


def _fast_parse_sql(texts: Sequence[str]) -> str:
    """Build SQL that parses posts from ``raw_response`` with a fixed schema, yielding null if that may be lossy."""
    fields = {TEXT_KEYS[name]: "string" for name in texts} | TYPED_KEYS
    child_schema = f"struct<data: struct<{', '.join(f'{key}: {data_type}' for key, data_type in fields.items())}>>"
    text_exprs = {name: f"child.data.{TEXT_KEYS[name]}" for name in texts}
    fallback_conditions = [
        "child.data.created_utc % 1 != 0",
        f"child.data.created_utc NOT {_IN_EPOCH_RANGE}",
    ]
    fallback_conditions += map(json_sql.may_be_reprinted, text_exprs.values())
    may_be_rounded = json_sql.may_be_rounded("raw_response", "created_utc")
    needs_fallback = f"exists(children, child -> {' OR '.join(fallback_conditions)}) OR {may_be_rounded}"
    return json_sql.let(
        "children",
        json_sql.parse_object(
            "raw_response", f"data: struct<children: array<{child_schema}>>"
        )
        + CHILDREN_PATH,
        f"if({needs_fallback}, NULL, transform(children, child -> {_post(text_exprs, 'child.data', _EMPTY_CAST_ERRORS_SQL)}))",
    )


def _exact_parse_sql(texts: Sequence[str], declared: Sequence[PayloadColumn]) -> str:
    """Build the exact-parse SQL. Uncastable scalars are errors; missing values, nulls, objects and arrays become null."""
    raw_fields = {
        key: json_sql.at("child.data", f".{key}")
        for key in (*TYPED_KEYS, *TEXT_KEYS.values())
    }
    epoch = json_sql.whole_number(raw_fields["created_utc"])
    typed_struct = _named_struct_sql(
        score=json_sql.whole_number(raw_fields["score"]),
        num_comments=json_sql.whole_number(raw_fields["num_comments"]),
        is_self=json_sql.true_or_false(raw_fields["is_self"]),
        created_utc=json_sql.let(
            "epoch", epoch, f"if(epoch {_IN_EPOCH_RANGE}, epoch, NULL)"
        ),
    )
    cast_errors = []
    for key in TYPED_KEYS:
        error = _named_struct_sql(
            field=f"'{key}'",
            raw_value=f"coalesce({json_sql.number_text(raw_fields[key])}, to_json({raw_fields[key]}))",
        )
        cast_errors.append(
            f"if(typed.{key} IS NULL AND {json_sql.scalar_text(raw_fields[key])} IS NOT NULL, {error}, NULL)"
        )
    values = {name: json_sql.scalar_text(raw_fields[TEXT_KEYS[name]]) for name in texts}
    if declared:
        values["declared"] = _named_struct_sql(
            **{column.name: column.sql("child.data") for column in declared}
        )
    post = _post(
        values,
        "typed",
        f"filter(array({', '.join(cast_errors)}), fault -> fault IS NOT NULL)",
    )
    children = json_sql.at(
        json_sql.parse("raw_response", boxed=True),
        CHILDREN_PATH,
        "array<struct<data: variant>>",
    )
    return (
        f"transform({children}, child -> {json_sql.let('typed', typed_struct, post)})"
    )


@cache
def _parse_posts_sql(
    texts: tuple[str, ...], declared: tuple[PayloadColumn, ...] = ()
) -> str:
    """Build SQL for the array of posts in ``raw_response``. Payload columns have arbitrary paths, so need the exact parse."""
    exact_sql = _exact_parse_sql(texts, declared)
    return exact_sql if declared else f"coalesce({_fast_parse_sql(texts)}, {exact_sql})"


def entries(
    bronze: DataFrame,
    texts: tuple[str, ...] = ALL_TEXT_FIELDS,
    declared: tuple[PayloadColumn, ...] = (),
) -> DataFrame:
    """Parse a bronze scan into typed, uncleaned rows, including any ``declared`` payload columns.

    Each listing element produces a row with its ``child_index`` and its cast errors in ``faults``.
    An envelope without elements produces one row with a null index. Its ``page_fault`` says why
    the payload is not a valid listing, or is null if the listing is simply empty.
    """
    envelopes = spread(bronze.select(*ENVELOPE_COLUMNS, "raw_response"))
    pages = envelopes.withColumn("_posts", F.expr(_parse_posts_sql(texts, declared)))
    page_error = (
        F.when(F.col("_posts").isNotNull(), None)
        .when(F.col("raw_response").isNull(), "missing")
        .when(json_values.is_valid("raw_response"), "no_children")
        .otherwise("invalid_json")
    )
    flagged_pages = pages.withColumns(
        {
            "page_fault": page_error,
            "unusable_payload": F.when(F.col("_posts").isNull(), F.col("raw_response")),
        }
    )
    # An inner explode would make Spark push a size filter below the parse, parsing each page two more times.
    exploded = flagged_pages.select(
        *ENVELOPE_COLUMNS,
        "page_fault",
        "unusable_payload",
        F.posexplode_outer("_posts").alias("child_index", "_post"),
    )
    payload_columns = [
        F.col(f"_post.declared.{column.name}").alias(
            column.name, metadata=column.metadata()
        )
        for column in declared
    ]
    return exploded.select(*exploded.columns[:-1], "_post.*", *payload_columns).drop(
        "declared"
    )


def sightings(
    bronze: DataFrame,
    texts: tuple[str, ...] = ALL_TEXT_FIELDS,
    declared: tuple[PayloadColumn, ...] = (),
) -> DataFrame:
    """Return one observation per listing element, including those with cast errors."""
    observations = entries(bronze, texts, declared).filter(
        F.col("child_index").isNotNull()
    )
    return observations.drop("page_fault", "unusable_payload")


def is_uncastable() -> Column:
    """Return a non-null predicate that is true when a row has a cast error."""
    return F.coalesce(F.array_size("faults") > 0, F.lit(False))


def filter_castable(df: DataFrame, strict: bool = False) -> DataFrame:
    """Drop observations with cast errors or, if ``strict``, fail the job on the first one."""
    message = F.concat_ws(" ", F.lit(UNCASTABLE_MESSAGE), "run_id", F.to_json("faults"))
    is_castable = F.when(
        is_uncastable(), F.raise_error(message) if strict else F.lit(False)
    ).otherwise(True)
    return df.filter(is_castable).drop("faults")


def apply_cleaning_rules(df: DataFrame) -> DataFrame:
    """Apply each cleaning rule whose source column is present in ``df``."""
    rules = {
        name: F.expr(sql)
        for name, (source_column, sql) in CLEANING_RULES.items()
        if source_column in df.columns
    }
    return df.withColumns(rules).drop("url")


def stage(
    bronze: DataFrame, texts: tuple[str, ...] = ALL_TEXT_FIELDS, strict: bool = False
) -> DataFrame:
    """Return typed, cleaned observations with their ``child_index`` in the page."""
    return apply_cleaning_rules(filter_castable(sightings(bronze, texts), strict))


def view_sql(bronze_table: str) -> str:
    """Build a single SQL query for the rows of ``stage``, reading the table or view ``bronze_table``."""
    posts_sql = f"SELECT {', '.join(ENVELOPE_COLUMNS)}, inline_outer({_parse_posts_sql(ALL_TEXT_FIELDS)}) FROM {bronze_table}"
    columns = (
        f"{CLEANING_RULES[name][1]} AS {name}" if name in CLEANING_RULES else name
        for name in STAGED_COLUMNS
    )
    return (
        f"SELECT {', '.join(columns)} FROM ({posts_sql}) WHERE array_size(faults) = 0"
    )


def publish_view(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Register staging as a temporary view for SQL consumers, and return it."""
    stage(bronze, strict=strict).select(*STAGED_COLUMNS).createOrReplaceTempView(VIEW)
    return bronze.sparkSession.table(VIEW)


def stg_posts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish the staging view over bronze and return it. Nothing is materialized."""
    return publish_view(read_posts_raw(spark, data_dir), strict)
