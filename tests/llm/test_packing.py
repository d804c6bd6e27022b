import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs
from creditloom.llm.packing import (
    Packer,
    Packing,
    Piece,
    assemble_sequences,
    pack_documents,
)
from creditloom.llm.tokens import ID_TYPE, BulkTokenizer, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    expected_token_ids,
    make_text,
    reassemble_token_ids,
    with_conflicting_columns,
)


def sequence_lengths(pieces) -> list[int]:
    """Return token counts per sequence in ascending order, asserting that pieces are contiguous and non-empty."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == token_counts[piece["sequence_id"]]
            and piece["length"] > 0
        )
        token_counts[piece["sequence_id"]] += piece["length"]
    return sorted(token_counts.values())


def pack_lengths(lengths: list[int], packing: Packing) -> Packer:
    packer = Packer(packing, 0, 0)
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, 0, length, np.arange(length, dtype=ID_TYPE).tobytes()))
    return packer


def test_packer_uses_best_fit_and_emits_fullest_window():
    emitted = pack_lengths(
        [6, 7, 2, 8], Packing(capacity=10, open_windows=2, max_padding=10)
    ).take()
    assert emitted["doc_id"].to_pylist() == [1, 2]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 16))
def test_every_token_is_packed_once_within_padding_limit(
    lengths, open_windows, max_padding
):
    packer = pack_lengths(lengths, Packing(16, open_windows, max_padding))
    packer.consolidate()
    packer.close(as_leftovers=False)
    pieces = packer.take().to_pylist()
    assert reassemble_token_ids(pieces) == {
        doc_id: list(range(length)) for doc_id, length in enumerate(lengths)
    }
    assert all(
        16 - max_padding <= length <= 16 for length in sequence_lengths(pieces)[1:]
    )


def test_merging_across_partitions_leaves_at_most_one_underfilled_sequence(spark):
    texts = {doc_id: make_text(doc_id, 1 + doc_id % 23) for doc_id in range(120)}
    pieces_df = pack_documents(
        make_documents(spark, texts.items(), 7), 1, packing=Packing(96, 4, 2, fan_in=2)
    )
    rows = pieces_df.collect()
    assert reassemble_token_ids(rows) == expected_token_ids(texts)
    assert all(94 <= length <= 96 for length in sequence_lengths(rows)[1:])
    for sequence in assemble_sequences(pieces_df, pad_id=7, capacity=96).collect():
        sequence_pieces = sorted(
            (row.offset, row.ids)
            for row in rows
            if row.sequence_id == sequence.sequence_id
        )
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert (
            sequence.ids
            == b"".join(ids for _, ids in sequence_pieces) + b"\7\0\0\0" * padding
        )
        assert sequence.boundaries == [offset for offset, _ in sequence_pieces]


def test_non_byte_level_tokenizer_encodes_full_texts(spark):
    texts = {1: "Hello,  World. It's   late", 2: None}
    vocab_name = "word_bpe_49k.json"
    pieces_df = pack_documents(
        make_documents(spark, texts.items(), 1),
        1,
        str(Path(os.environ["TOKENIZER_DIR"], vocab_name)),
    )
    assert reassemble_token_ids(pieces_df.collect()) == expected_token_ids(
        texts, vocab_name
    )


def test_packs_all_edge_case_rows(spark):
    pieces = pack_documents(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), 1
    ).collect()
    token_ids = expected_token_ids(dict(enumerate(text for _, text in EDGE_CASE_ROWS)))
    actual = [
        (row.doc_id, *token)
        for row in pieces
        for token in enumerate(np.frombuffer(row.ids, ID_TYPE), row.start)
    ]
    expected = [
        (doc_id, *token)
        for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)
        for token in enumerate(token_ids[i])
    ]
    assert Counter(actual) == Counter(expected)
    assert pack_documents(make_documents(spark, []), 1).collect() == []


def test_packing_job_fills_sequences(spark, tiny):
    token_ids = expected_token_ids(
        dict(jobs.read_documents(spark, tiny).select("doc_id", "text").collect())
    )
    pieces = jobs.packed_pieces(spark, tiny).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id], ID_TYPE)[piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, token_ids.values()))
        and 2040 <= lengths[1] <= lengths[-1] <= 2048
    )


def test_rejects_invalid_fan_in():
    with pytest.raises(ValueError, match="fan-in"):
        Packing(fan_in=1)


def test_bulk_encoding_across_many_slices_matches_reference_tokenizer():
    texts = (
        [None] * 600_000
        + [make_text(i, 4_000) + " é,\n" for i in range(80)]
        + ["", None]
    )
    actual = (
        BulkTokenizer(read_vocabulary(None, "byte_bpe_50k.json"))
        .encode(pa.array(texts))
        .to_pylist()
    )
    ids_with_eos = expected_token_ids({text: text for text in texts})
    expected = {
        text: np.array(ids[:-1], ID_TYPE).tobytes()
        for text, ids in ids_with_eos.items()
    }
    assert actual == [expected[text] for text in texts]
