"""Bronze audits: quarantined records, schema drift, and row count reconciliation across layers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import json_values
from threadmart.functions.times import utc_day
from threadmart.models import staging
from threadmart.operators.joins import lookup_join, spread
from threadmart.operators.ranking import deduplicate_by_key
from threadmart.sources.inputs import read_posts_raw
from threadmart.sources.listings import CHILDREN_PATH
from threadmart.storage.scratch import materialize
from threadmart.storage.warehouse import Warehouse

WHOLE_PAYLOAD = -1


def faults(bronze_df: DataFrame) -> DataFrame:
    """Return one row per invalid payload or cast failure. Deduplication runs last, when few rows remain."""
    page_fault = F.col("page_fault")
    page_errors = F.array(
        F.struct(
            F.lit("raw_response").alias("field"),
            F.col("unusable_payload").alias("raw_value"),
        )
    )
    errors_df = staging.entries(bronze_df, texts=()).select(
        "run_id",
        F.coalesce("child_index", F.lit(WHOLE_PAYLOAD))
        .cast("long")
        .alias("child_index"),
        F.coalesce(page_fault, F.lit("uncastable")).alias("reason"),
        "community",
        F.inline(
            F.when(page_fault.isNotNull(), page_errors).otherwise(F.col("faults"))
        ),
    )
    deduped_df = deduplicate_by_key(errors_df, "run_id", "child_index", "field")
    return deduped_df.select(
        "run_id", "child_index", "field", "reason", "community", "raw_value"
    )


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records rejected by staging, with the location and reason of each error."""
    quarantine = Warehouse.temporary(spark).quarantine("payload_faults")
    quarantine.replace(faults(read_posts_raw(spark, data_dir)))
    return quarantine.read()


def count_envelope_fields(bronze_df: DataFrame) -> DataFrame:
    """Return each distinct envelope's ``day`` and the count of each (field, json_type) in its posts.

    The row with a null field holds the post count. Envelopes are reduced to these counts before deduplication
    to avoid shuffling payloads.
    """

    def get_field_types(child: Column) -> Column:
        entries = F.map_entries(
            F.transform_values(
                child["data"], lambda _, value: json_values.json_type(value)
            )
        )
        return F.array_prepend(entries, F.lit(None))

    def is_group_end(position: Column) -> Column:
        return (position == F.size("kinds")) | ~F.get("kinds", position).eqNullSafe(
            F.get("kinds", position - 1)
        )

    def count_group(end: Column, index: Column) -> Column:
        count = end - F.coalesce(F.get("ends", index - 1), F.lit(0))
        entry = F.get("kinds", end - 1)
        return F.struct(
            entry["key"].alias("field"),
            entry["value"].alias("json_type"),
            count.alias("occurrences"),
        )

    children = json_values.at(
        json_values.parse("raw_response"),
        CHILDREN_PATH,
        "array<struct<data: map<string, variant>>>",
    )
    field_types = F.sort_array(
        F.flatten(F.array_compact(F.transform(children, get_field_types)))
    )
    counts_df = (
        bronze_df.select(
            "run_id", utc_day("ingested_at").alias("day"), field_types.alias("kinds")
        )
        .withColumn(
            "ends", F.filter(F.transform("kinds", lambda _, i: i + 1), is_group_end)
        )
        .select("run_id", "day", F.transform("ends", count_group).alias("counts"))
    )
    return deduplicate_by_key(counts_df, "run_id").select("day", F.inline("counts"))


def profile_fields(bronze_df: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last day of every field and JSON type observed in posts."""
    by_field_type = count_envelope_fields(spread(bronze_df)).groupBy(
        "field", "json_type"
    )
    date_bounds = F.min("day").alias("first_day"), F.max("day").alias("last_day")
    profile_df = materialize(
        by_field_type.agg(F.sum("occurrences").alias("occurrences"), *date_bounds)
    )
    post_count = (
        profile_df.filter(F.col("field").isNull()).select("occurrences").scalar()
    )
    return profile_df.filter(F.col("field").isNotNull()).select(
        "field",
        "json_type",
        "occurrences",
        (F.col("occurrences") / post_count).alias("share"),
        "first_day",
        "last_day",
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each post field and JSON type was observed, to detect schema drift."""
    return profile_fields(read_posts_raw(spark, data_dir))


def reconcile_layers(bronze_df: DataFrame) -> DataFrame:
    """Reconcile daily row counts from bronze to silver.

    Silver keeps each post's latest observation, so only the post's last ingestion day is needed.
    """
    ingest_day = utc_day("ingested_at").alias("ingest_day")
    is_staged = F.col("child_index").isNotNull() & ~staging.is_uncastable()
    post_counts_df = (
        staging.entries(bronze_df, staging.ID_ONLY)
        .groupBy(
            ingest_day,
            is_staged.alias("is_staged"),
            F.when(is_staged, F.col("post_id")).alias("post_id"),
        )
        .agg(
            F.count("page_fault").alias("unusable"),
            F.count("child_index").alias("children"),
        )
    )
    last_day = F.max("ingest_day").over(Window.partitionBy("is_staged", "post_id"))
    outcomes_df = (
        post_counts_df.withColumn(
            "is_kept", F.col("is_staged") & F.col("ingest_day").eqNullSafe(last_day)
        )
        .groupBy("ingest_day")
        .agg(
            F.sum("unusable").alias("unusable_envelopes"),
            F.sum("children").alias("children"),
            F.sum(F.when(F.col("is_staged"), 0).otherwise(F.col("children"))).alias(
                "uncastable"
            ),
            F.count_if("is_kept").alias("kept"),
        )
    )
    envelope_counts_df = bronze_df.groupBy(ingest_day).agg(
        F.count("*").alias("envelopes"),
        (F.count("*") - F.count_distinct("run_id")).alias("repeated_envelopes"),
    )
    return lookup_join(
        envelope_counts_df, outcomes_df, ["ingest_day"], match_nulls=True
    ).select(
        *envelope_counts_df.columns,
        "unusable_envelopes",
        "children",
        "uncastable",
        (F.col("children") - F.col("uncastable") - F.col("kept")).alias("superseded"),
        "kept",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries per ingestion day that failed casting, were superseded by a later observation, or were kept."""
    return reconcile_layers(read_posts_raw(spark, data_dir))


def measure_cleaning_effects(bronze_df: DataFrame) -> DataFrame:
    """Count the values that each cleaning rule leaves unchanged, sets to null or rewrites.

    Raw and cleaned values come from the same parsed element, so comparing them needs no join.
    """
    rules = {
        name: (raw_col, F.expr(sql_expr))
        for name, (raw_col, sql_expr) in staging.CLEANING_RULES.items()
    }
    text_cols = tuple(
        raw_col for raw_col, _ in rules.values() if raw_col in staging.TEXT_KEYS
    )
    metrics = []
    for name, (raw_col, cleaned) in rules.items():
        unchanged = F.count_if(F.col(raw_col).eqNullSafe(cleaned))
        nulled = F.count_if(F.col(raw_col).isNotNull() & cleaned.isNull())
        metrics.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("rows_compared"),
                unchanged.alias("unchanged"),
                nulled.alias("nulled"),
                (F.count("*") - unchanged - nulled).alias("rewritten"),
            )
        )
    metrics_df = staging.filter_castable(staging.sightings(bronze_df, text_cols)).agg(
        F.array(*metrics).alias("effects")
    )
    return metrics_df.select(F.inline("effects"))


def legacy_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that change when a consumer migrates from the legacy silver table to staging."""
    return measure_cleaning_effects(read_posts_raw(spark, data_dir))
