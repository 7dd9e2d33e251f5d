"""Check that token IDs round-trip exactly and that the Parquet layout supports selective reads."""

import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_text
from threadmart.llm import encoding, queries
from threadmart.llm.encoding import Encoding
from threadmart.llm.tables import read_table
from threadmart.llm.token_store import ShardLayout, TokenStore

TEXTS = [generate_text(seed, 1 + seed % 200) for seed in range(1500)]
TEXT_FRAGMENTS = st.one_of(
    st.characters(codec="utf-8"),
    st.sampled_from([*" \t\n\x0b\x1c\xa0\u0301Σİ", "'s", "<|endoftext|>"]),
)


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def by_word():
    return Encoding.from_file(tokenizer_path(), 2, by_word=True)


@pytest.fixture(scope="module")
def encode(by_word):
    return by_word.encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, by_word, tmp_path_factory):
    layout = ShardLayout(
        request.param, row_group_bytes=16 << 10, page_bytes=2 << 10, page_rows=16
    )
    docs_df = (
        documents(spark, TEXTS).repartition(5).selectExpr("*", "doc_id % 3 as shard")
    )
    return TokenStore.write(
        docs_df,
        str(tmp_path_factory.mktemp("stores") / request.param),
        by_word,
        layout,
        ["shard"],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert encode(pa.array(texts)).to_pylist() == [ids_of(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(by_word, ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    encode = by_word.encoder()
    assert [encode(pa.array([text]))[0].as_py() for text in TEXTS[30:40]] == [
        ids_of(text) for text in TEXTS[30:40]
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = " Two  spaces,\nand 🐞"
    (ids,) = Encoding.from_file(path, 50256).encoder()(pa.array([text])).to_pylist()
    assert ids == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        50256,
    ]
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(path, 50256, by_word=True)


def test_parquet_files_have_expected_order_row_groups_encodings_and_indexes(
    store, ids_of
):
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store.path, "tokens").glob("part-*"))
    ]
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == [
        ids_of(text) for text in TEXTS
    ]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    columns = {
        (column := row_groups[0].column(i)).path_in_schema: column
        for i in range(row_groups[0].num_columns)
    }
    assert len(row_groups) > len(files) and all(
        group.total_byte_size < 64 << 10 for group in row_groups
    )
    expected_encoding = (
        "RLE_DICTIONARY" if store.path.endswith("dictionary") else "DELTA_BINARY_PACKED"
    )
    assert (
        expected_encoding in columns["ids.list.element"].encodings
        and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    )
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_metadata_lookup_uses_predicate_pushdown_and_column_pruning(store, ids_of):
    lookup_df = (
        store.documents().filter("doc_id = 700").select("n_tokens", "metadata.shard")
    )
    assert collect_tuples(lookup_df) == [(len(ids_of(TEXTS[700])), 1)]
    plan = get_physical_plan(lookup_df)
    assert "EqualTo(doc_id,700)" in plan and not re.search("ReadSchema: .*ids:", plan)


def test_reads_token_ranges_with_shard_filter_pushdown(store, ids_of):
    all_tokens = [token for text in TEXTS for token in ids_of(text)]
    for start, end in [
        (0, 1),
        (1234, 90_000),
        (len(all_tokens) - 5, len(all_tokens) + 9),
        (7, 7),
        (10**9, 10**10),
    ]:
        chunks = sorted(collect_tuples(store.stretch(start, end), "start", "ids"))
        assert [token for _, ids in chunks for token in ids] == all_tokens[start:end]
    assert re.search(
        r"PushedFilters: .*\(shard,", get_physical_plan(store.stretch(1234, 1300))
    )


def test_write_fails_if_store_exists(spark, store, by_word):
    with pytest.raises(AnalysisException):
        TokenStore.write(documents(spark, ["other"]), store.path, by_word)


def test_handles_edge_case_rows(spark, ids_of):
    long_text = generate_text(1, 100_000)
    input_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (None, "last"),
            (2, ""),
            (-1, None),
            (3, "twice"),
            (3, "twice"),
            (4, long_text),
        ],
    )
    digests_df = queries.stored_token_digests(
        input_df.selectExpr("*", "'x' as offset", "1 as ids", "2 as start")
    )
    sorted_rows = [
        (-1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (None, "last"),
    ]
    assert_same_rows(collect_tuples(digests_df), expected_digests(ids_of, sorted_rows))
    assert queries.stored_token_digests(input_df.limit(0)).collect() == []


def expected_digests(tokenize, rows: list[tuple]) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in rows:
        ids = tokenize(text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    return expected


def test_token_output_query_matches_reference_digests(spark, data_dir, ids_of):
    rows = sorted(
        collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert_same_rows(
        collect_tuples(queries.token_output(spark, data_dir)),
        expected_digests(ids_of, rows),
    )
