"""Read and write bronze envelopes as newline-delimited JSON: one object per line, with nested payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import json_values
from threadmart.functions.times import parse_iso_instant
from threadmart.operators.joins import spread
from threadmart.operators.ordered import OrderedWindowSpec, OrderedGroups
from threadmart.schemas import BRONZE, BRONZE_JSON_COLUMNS, TIMESTAMP
from threadmart.session import apply_required_settings
from threadmart.sources.inputs import read_batch_lines, read_posts_raw
from threadmart.sources.listings import CHILDREN_PATH
from threadmart.storage.table import Table
from threadmart.storage.warehouse import Warehouse

PREVIEW_LENGTH = 500

BLANK, VALID, BROKEN = "blank", "valid", "broken"
_JSON_WHITESPACE = " \t\r\n"


def read_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line_no, line_text). Large files are read and numbered in parallel."""
    apply_required_settings(spark)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.lit(1).alias("line"),
        F.col("value").alias("line_text"),
    )
    numbered_df = OrderedGroups.of(lines, "file_name").annotate(
        OrderedWindowSpec(["split", "position"], sums=["line"])
    )
    return numbered_df.select(
        "file_name", F.col("running_line").alias("line_no"), "line_text"
    )


def _read_column(name: str) -> tuple[Column, Column]:
    """Return expressions for a bronze column's value in a parsed line and for whether that value is valid."""
    value = json_values.at("_document", f".{name}")
    if name in BRONZE_JSON_COLUMNS:
        text = F.col("_texts")[name]
        # Text extraction strips the quotes from strings, so only they need re-encoding.
        is_string = json_values.at("_document", f".{name}", "binary").isNotNull()
        return F.when(is_string, json_values.json_literal(text)).otherwise(text), F.lit(
            True
        )
    typed_value = json_values.string_content(value)
    if BRONZE[name].dataType == TIMESTAMP:
        typed_value = parse_iso_instant(typed_value)
    is_absent = value.isNull() | F.is_variant_null(value)
    return typed_value, (
        typed_value.isNotNull()
        if name == "run_id"
        else typed_value.isNotNull() | is_absent
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and validate it against the bronze schema.

    Adds the bronze columns, ``key_count``, ``child_count`` and a ``state``: blank, valid or broken.
    A valid line is a JSON object with a run_id whose other known keys are absent, null or of the
    declared type. Materialize the result before filtering, or predicate pushdown will duplicate the parsing.
    """
    json_texts = json_values.extract_fields_as_text("line_text", *BRONZE_JSON_COLUMNS)
    parsed_df = lines.withColumns(
        {"_document": json_values.parse("line_text"), "_texts": json_texts}
    )
    keys = F.map_keys(json_values.at("_document", "", "map<string, struct<>>"))
    columns = {name: _read_column(name) for name in BRONZE.names}
    state = F.when(F.ltrim("line_text", F.lit(_JSON_WHITESPACE)) == "", BLANK)
    for _, is_valid in columns.values():
        state = state.when(~is_valid, BROKEN)
    return parsed_df.select(
        *lines.columns,
        state.otherwise(VALID).alias("state"),
        *[value.alias(name) for name, (value, _) in columns.items()],
        F.array_size(keys).cast("long").alias("key_count"),
        json_values.array_length("_document", f".raw_response{CHILDREN_PATH}").alias(
            "child_count"
        ),
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Return one row per file showing whether it can be loaded and, if not, its first malformed line."""
    is_malformed = F.col("state") == BROKEN
    return (
        parse_lines(lines)
        .select(
            "file_name",
            "line_no",
            "state",
            F.substring("line_text", 1, PREVIEW_LENGTH).alias("preview"),
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("state") == BLANK).alias("blank_lines"),
            F.count_if(is_malformed).alias("broken_lines"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_broken_line"),
            (F.count_if(is_malformed) == 0).alias("loadable"),
            F.min_by("preview", "line_no").alias("preview"),
        )
    )


def ndjson_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts, the first malformed line and a preview of each batch file for review before loading."""
    return build_file_report(spread(read_batch_lines(spark, data_dir)))


def encode_lines(envelopes: DataFrame) -> DataFrame:
    """Serialize each envelope to a JSON ``line_text``, with every key present and non-ASCII text unescaped."""
    members = []
    for name in BRONZE.names:
        encode = (
            json_values.nested_json
            if name in BRONZE_JSON_COLUMNS
            else json_values.json_literal
        )
        members.append(F.concat(F.lit(f'"{name}":'), encode(name)))
    return envelopes.select(
        F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")).alias("line_text")
    )


def export_table(warehouse: Warehouse) -> Table:
    return warehouse.table("exports/posts_raw", file_format="text")


def export_envelopes(envelopes: DataFrame, target: Table) -> None:
    """Overwrite the export table. Afterwards, ``target.current_paths()`` returns the folder with the new files."""
    target.replace(encode_lines(envelopes))


def read_envelope_files(
    spark: SparkSession, paths: list[str] | str, schema=BRONZE
) -> DataFrame:
    """Read files known to be valid, keeping nested payloads as their exact text. A malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)


def bronze_ndjson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze as newline-delimited JSON, then read back and parse each line."""
    target = export_table(Warehouse.temporary(spark))
    export_envelopes(spread(read_posts_raw(spark, data_dir)), target)
    return parse_lines(target.read()).select(
        "run_id",
        "ingested_at",
        "source",
        "community",
        "key_count",
        "child_count",
        "line_text",
    )
