import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from georollup.llm import bpe
from georollup.llm.merge_replay import MergeTable
from georollup.llm.reports import token_digests
from georollup.llm.vocabulary import read_ranks
from tests.llm.corpora import (
    collect_by_doc_id,
    documents_from_texts,
    physical_plan,
    read_parquet_rows,
)
from tests.support import assert_rows, create_df

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoder(read_ranks())


def test_token_digests_match_tiktoken(spark, corpus, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        ids_csv = ",".join(map(str, ids))
        return len(ids), *[
            hashlib.sha256(part.encode()).hexdigest() for part in (ids_csv, text)
        ]

    result = token_digests(spark, corpus)
    assert "Exchange" not in physical_plan(result)
    assert_rows(
        result,
        [
            (r["doc_id"], *compute_digests(r["text"] or ""))
            for r in read_parquet_rows(corpus)
        ],
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_random_unicode_matches_tiktoken_and_round_trips(
    spark, expected_ids, block_bytes
):
    rng = random.Random(0)
    alphabet = [chr(code) for code in range(0x500)] + list(
        "  \n'stre日本🏨\u2028\u3000"
    ) * 40
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(60)]
    result = bpe.decode(
        bpe.encode(documents_from_texts(spark, texts), block_bytes=block_bytes)
    )
    assert collect_by_doc_id(result, "token_ids") == [
        expected_ids(text) for text in texts
    ]
    assert collect_by_doc_id(result, "decoded") == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    tokens=st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=30
    ),
    words=st.lists(st.text("ab", min_size=1, max_size=24), max_size=12),
)
def test_merge_table_matches_tiktoken_for_any_rank_order(tokens, words):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    actual = MergeTable(ranks).encode([word.encode() for word in words])
    assert actual.to_pylist() == list(map(build_tiktoken_encoder(ranks), words))


def test_newly_formed_lower_rank_pair_merges_first():
    table = MergeTable(SINGLE_BYTE_RANKS | {b"aba": 256, b"ab": 257})
    assert table.encode([b"abab", b"abbab"]).to_pylist() == [[256, 98], [257, 98, 257]]


def test_null_or_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [0, 1], [0, None], [-1], [10**6]]
    df = create_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    assert collect_by_doc_id(bpe.decode(df), "decoded") == [
        None,
        b"",
        b'!"',
        None,
        None,
        None,
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is corrupted on purpose.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(invalid_df)).select("decoded").first()[0]
        == "a\ufffdb".encode()
    )


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(str(tmp_path / "ranks"))
