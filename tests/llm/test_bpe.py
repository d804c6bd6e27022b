import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs
from creditloom.llm.bpe import SPLIT_PATTERN, BytePairEncoding, TreeCodec
from creditloom.llm.tokens import ID_TYPE, BulkTokenizer, read_vocabulary
from creditloom.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, with_conflicting_columns

EDGE_CASE_TEXT = st.text(
    " \n\t\r\x1c\x85\xa0\u2003\u3000aest'l1٣.,!é日😀", max_size=30
) | st.text(st.characters(max_codepoint=0x52F), max_size=30)


def read_ranks(name: str) -> dict[bytes, int]:
    fields = read_vocabulary(None, name).split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@pytest.fixture(scope="module")
def expected():
    return make_reference_encoder(read_ranks("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoders():
    return TreeCodec(read_ranks("byte_bpe_50k.tiktoken")), BulkTokenizer(
        read_vocabulary(None, "byte_bpe_50k.json")
    )


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoders, expected, texts):
    for encoder in encoders:
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(expected, texts)
        )


@settings(max_examples=300, deadline=None)
@given(
    merges=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    text=st.text("ab", max_size=80),
)
def test_token_boundaries_match_reference_for_any_vocabulary(merges, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assert TreeCodec(ranks).encode(pa.array([text]))[
        0
    ].as_py() == make_reference_encoder(ranks)(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_of_long_repeated_runs_matches_reference(name):
    ranks = read_ranks(name)
    texts = ["a" * 20_001, " " * 5_000 + "x", "ha" * 4_000, "=" * 9_999, "語" * 3_000]
    assert TreeCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_edge_case_rows_round_trip(spark, expected):
    encoding = BytePairEncoding(spark)
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    rows = encoding.decode(
        encoding.encode(docs.withColumn("ids", docs.doc_id))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.ids == expected(row.text) and row.decoded.decode() == (row.text or "")
        for row in rows
    )
    assert encoding.decode(encoding.encode(make_documents(spark, []))).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_local_df(spark, [(None,), (b"\1\0",), (b"\xff" * 4,)], "ids binary")
    assert [
        row.decoded for row in BytePairEncoding(spark).decode(ids_df).collect()
    ] == [None] * 3


def test_round_trip_job_reports_digests_of_token_ids_and_text(spark, tiny, expected):
    texts = dict(jobs.read_documents(spark, tiny).select("doc_id", "text").collect())
    assert set(jobs.bpe_round_trip(spark, tiny).collect()) == {
        (
            doc_id,
            len(expected(text)) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (expected(text), text.encode())
            ),
        )
        for doc_id, text in texts.items()
    }
