"""Check secret detection against Python regexes and brute-force window entropy. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_column_by_id,
    documents,
    generate_text,
)
from threadmart.llm import queries
from threadmart.llm.secret_scan import max_window_entropy, scan_secrets
from threadmart.llm.tables import read_table

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def expected_rule_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_per_doc = collect_column_by_id(
        scan_secrets(documents(spark, texts), **options), "secrets"
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_doc
    ]


def key(
    seed: int, alphabet: str = string.ascii_letters + string.digits, length: int = 40
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_rule_spans_match_python_regex(spark):
    fragments = "token Token API_KEY apikey paſſwd = : \" ' AKIA ZZ99ZZ99 abcdef012345 x 🐞 é".split()
    fragments += [" ", "\n", "token="]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=80)) for seed in range(300)
    ]
    texts += [
        "token=token = abcdefg",
        "secret:" + "a1" * 12,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
    ]
    expected = [expected_rule_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in spans if "entropy" not in span[0]]
        for spans in scan_spans(spark, texts)
    ] == expected


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = ['🐞 Api_Key" : "abcdef"', "password = abcde", "secret:" + "a1" * 12]
    assert scan_spans(spark, texts) == [
        [("assign", 2, 20)],
        [],
        [("assign", 0, 31), ("hex", 7, 31)],
    ]


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 12 * math.log2(count / 12) for count in Counter(window).values()
        )

    texts = [key(seed, "abcdefgh"[: 1 + seed % 8], 12 + seed) for seed in range(40)]
    entropy_df = documents(spark, texts).withColumn(
        "peak", max_window_entropy(F.col("text"), "abcdefgh", 12)
    )
    expected = [
        max(entropy(text[start : start + 12]) for start in range(len(text) - 11))
        for text in texts
    ]
    assert collect_column_by_id(entropy_df, "peak") == pytest.approx(expected, abs=1e-5)


def test_detects_random_keys_and_ignores_benign_strings(spark):
    benign_texts = [
        generate_text(1, 500),
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "quickBrownFoxJumpsOverTheLazyDog",
        "example.org/quick-brown/fox-jumps-over/a-lazy-dog-2024",
        "3f2b8c1e-9d47-4a65-b0e3-7c51a9d2f846",
        "Ab1" * 20,
    ]
    keys = [key(seed) for seed in range(50)] + [
        key(1, "0123456789ABCDEF"),
        "x" * 200 + key(2),
    ]
    actual = scan_spans(spark, benign_texts + [f"é {secret}." for secret in keys])
    assert [[span[1:] for span in spans] for spans in actual] == [[]] * 6 + [
        [(2, 2 + len(secret))] for secret in keys
    ]


def test_allowlist_suppresses_entropy_matches_but_not_rule_matches(spark):
    texts = [key(3), f"token={key(3)}", f"token={key(4)}"]
    assert scan_spans(spark, texts, allowed=[key(3)[:9]]) == [
        [],
        [("assign", 0, 46)],
        [("assign", 0, 46)],
    ]


def test_substrings_of_detected_key_are_not_reported_separately(spark):
    long_key = "x".join(
        ["", *(key(seed, string.ascii_uppercase + string.digits) for seed in range(3))]
    )
    assert scan_spans(spark, [long_key, f"token={long_key}"]) == [
        [("entropy_base64", 0, 123)],
        [("assign", 0, 129)],
    ]


def test_handles_edge_case_rows(spark):
    long_text = "passwd=hunter22 é " * 20_000
    rows = [
        (1, None, "x"),
        (2, "", None),
        (3, long_text, "x"),
        (None, "token=abcdef", "x"),
        (None, "token=abcdef", "x"),
    ]
    result_df = scan_secrets(
        create_df(spark, f"{DOCUMENT_SCHEMA}, secrets string", rows)
    )
    actual = collect_column_by_id(result_df, "secrets")
    assert [len(spans) for spans in actual] == [0, 0, 20_000, 1, 1] and actual[2][-1][
        "end"
    ] == len(long_text) - 3
    assert scan_secrets(documents(spark, [])).collect() == []


def test_secret_scan_query_matches_reference_without_python_udf_or_shuffle(
    spark, data_dir
):
    def summarize(text: str) -> tuple:
        spans = expected_rule_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    rows = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    result_df = queries.secret_scan(spark, data_dir)
    assert_same_rows(
        collect_tuples(result_df.drop("spans")),
        [(doc_id, *summarize(text or "")) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
