"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.llm.decontamination import find_leaks
from threadmart.llm.encoding import Encoding
from threadmart.llm.html_extraction import extract_main_text
from threadmart.llm.jaccard_join import compute_jaccard_classes
from threadmart.llm.license_scan import scan_licenses
from threadmart.llm.mixing import Mix, round_robin_weights
from threadmart.llm.neighbours import find_nearest_neighbours
from threadmart.llm.secret_scan import scan_secrets
from threadmart.llm.tables import read_table
from threadmart.llm.token_store import TokenStore
from threadmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from threadmart.llm.url_filter import UrlRule, filter_urls, is_junk_page
from threadmart.storage.scratch import scratch_folder

TRAINING_MIX = Mix(round_robin_weights([5, 2, 1]), volume=1.5, most_copies=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
QUERY_STRIDE = 50
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and toxic spans."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(F.col("toxicity.spans")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out 20% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule-based spans, and all spans."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    rule_spans = F.filter("secrets", lambda span: span["entropy"].isNull())
    return scanned.select(
        "doc_id",
        *[
            _count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(_format_spans(rule_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and its sampled word count."""
    copies = TRAINING_MIX.copies(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, searching all other embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard similarity >= 0.8)."""
    return compute_jaccard_classes(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, maximum template coverage and matched spans."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.array_max("licenses.coverage").alias("coverage"),
        _format_spans(scanned["licenses"], "license").alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, minimum edit distance and spans."""
    scanned = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.array_min("leaks.edits").alias("edits"),
        _format_spans(F.col("leaks"), "item_id").alias("spans"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Hosts are scored by their junk page rate."""
    pages = read_table(spark, data_dir, "pages")
    classified = filter_urls(
        pages, pages.select("url", is_junk_page("html").alias("bad")), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and token id checksum, as read back from a token store."""
    return stored_token_digests(read_table(spark, data_dir, "documents"))


def stored_token_digests(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, by default in scratch space, and read back (doc_id, start, n_tokens, ids_crc32).

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(
        documents,
        path or scratch_folder(documents.sparkSession).path,
        Encoding.from_file(tokenizer_path, END_ID, by_word=True),
        metadata=[name for name in ("source", "lang") if name in documents.columns],
    )
    return store.checksums()


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _count_secrets(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column, *label_fields: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    fields = (*label_fields, "start", "end")
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
