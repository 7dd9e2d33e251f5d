"""End-to-end pipeline tests on a synthetic corpus with known toxic, duplicate and contaminated documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpus import generate_toxic_text, generate_text
from threadmart.llm.tables import read_table
from threadmart.llm.token_store import TokenStore
from threadmart.storage.scratch import materialize

CORPUS_SCHEMA = "doc_id long, text string, source string"
CLEAN = range(200)
TOXIC = range(200, 240)
COPIES = range(240, 260)
LEAKED = range(260, 265)
EDGE_CASE_ROWS = [(300, None, None), (None, "no id", "a")]


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": create_df(spark, CORPUS_SCHEMA, rows).selectExpr(
            "*", "1 as toxicity", "2 as leaks", "3 as copies"
        ),
        "labels": create_df(
            spark,
            "doc_id long, toxic int",
            [(n, int(n in TOXIC)) for n in range(0, 230)],
        ),
        "benchmark": create_df(
            spark,
            "item_id long, text string",
            [(n, generate_text(900 + n, 25)) for n in LEAKED],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [generate_text(n, 100) for n in CLEAN] + [
        generate_toxic_text(n) for n in TOXIC
    ]
    texts += [generate_text(n % 10, 100) + " again" * (n % 2) for n in COPIES]
    texts += [f"{generate_text(n)} {generate_text(900 + n, 25)}" for n in LEAKED]
    rows = [(n, text, "abcc"[n % 4]) for n, text in enumerate(texts)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[:1] + EDGE_CASE_ROWS
    )


def test_stages_produce_expected_rows_and_match_full_run(spark, corpus_dir, tmp_path):
    docs, id_counts_by_stage = read_table(spark, corpus_dir, "documents"), []
    input_columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus_dir))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))
        )
    non_toxic, deduplicated, decontaminated, mixed, stored = id_counts_by_stage
    assert decontaminated == Counter(
        [*CLEAN, 300, None]
    ) and deduplicated == decontaminated + Counter(LEAKED)
    assert non_toxic == deduplicated + Counter([0, *COPIES])
    assert (
        stored == mixed
        and set(mixed) <= set(decontaminated)
        and all(mixed[doc_id] == 2 for doc_id in CLEAN[::4])
    )
    assert sum(mixed[doc_id] for doc_id in CLEAN) == pytest.approx(300, abs=2)
    store_path = str(tmp_path / "store")
    assert_same_rows(
        collect_tuples(corpus_pipeline.run(spark, corpus_dir, store_path)),
        collect_tuples(docs),
    )
    assert TokenStore(spark, store_path).documents().count() == stored.total()


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
