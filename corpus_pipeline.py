"""Convert raw documents to token IDs: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables, and processes the full output of the previous stage. All stages but the last preserve their input columns,
regardless of name. Null texts are treated as empty and long texts are not truncated. Every stage handles nulls and
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmart.llm.decontamination import drop_contaminated
from threadmart.llm.jaccard_join import drop_near_duplicates
from threadmart.llm.queries import TRAINING_MIX, stored_token_digests, toxicity_model
from threadmart.llm.tables import read_table
from threadmart.llm.toxicity import drop_toxic
from threadmart.storage.scratch import ScratchSpace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scored below 0.5 by a toxicity model trained on the labels table. Texts with no words are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to meet the per-source targets. Copies keep their ``doc_id``."""
    return TRAINING_MIX.apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token IDs for every row, including duplicates, and read back (doc_id, start, n_tokens, ids_crc32)."""
    return stored_token_digests(docs, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing tokens to ``store_path`` (default: scratch space).

    Each intermediate result is written as Parquet to the shared checkpoint directory and read back, so losing an
    executor only requires recomputing part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace()
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(spare=1)
    token_digests = write_stage(spark, docs, sf_dir, store_path)
    scratch.release()
    return token_digests
