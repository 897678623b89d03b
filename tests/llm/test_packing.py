"""Test sequence packing: exact token ID round trips and Hilbert curve ordering."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import generate_text, read_table_rows, table
from tests.support import collect_sorted_rows
from tradesift.llm.jobs import packed_pieces
from tradesift.llm.packing import (
    assemble_sequences,
    get_default_tokenizer_path,
    pack_documents,
)
from tradesift.session import session_settings


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_validate_pieces(pieces, sequence_tokens):
    """Return pieces sorted by sequence and offset, asserting that they are contiguous and fit."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_tokens)
        assert 0 < piece.length <= sequence_tokens - piece.offset
        position += piece.length
    return pieces


def test_job_packs_each_token_once_and_groups_similar_documents(
    spark, medium_data, ids_of
):
    docs = {row["doc_id"]: row for row in read_table_rows(medium_data, "documents")}
    tokens_by_doc = {doc_id: ids_of(row["text"]) for doc_id, row in docs.items()}
    n_packed = defaultdict(int)
    for piece in sort_and_validate_pieces(
        packed_pieces(spark, medium_data).collect(), 2048
    ):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            n_packed[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        n_packed[piece.doc_id] += piece.length
    assert n_packed == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }

    def count_language_changes(doc_ids):
        return sum(
            docs[left]["lang"] != docs[right]["lang"]
            for left, right in pairwise(doc_ids)
        )

    assert count_language_changes(n_packed) < 0.6 * count_language_changes(sorted(docs))


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of):
    long_text = generate_text(random.Random(3), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
        (5, "twice"),
        (6, "語" * 99),
    ]
    pieces_df = pack_documents(
        table(spark, [*rows, (None, "no id")]), get_default_tokenizer_path(), 100
    )
    unpacked = defaultdict(list)
    for piece in sort_and_validate_pieces(pieces_df.collect(), 100):
        unpacked[piece.doc_id, piece.curve_pass] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    assert unpacked == {(doc_id, 0): ids_of(text) for doc_id, text in rows} | {
        (4, 1): ids_of("twice")
    }

    token_stream = [token for token_ids in unpacked.values() for token in token_ids]
    sequences = sorted(assemble_sequences(pieces_df, 100, pad_id=-1).collect())
    assert [
        token for row in sequences for token in row.input_ids[: sum(row.lengths)]
    ] == token_stream


@pytest.mark.parametrize("n_documents, padding", [(4, 0), (5, 11)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_documents, padding):
    pieces_df = pack_documents(
        table(spark, enumerate([""] * n_documents)), get_default_tokenizer_path(), 16
    )
    [sequence] = assemble_sequences(pieces_df, 16).collect()
    assert sequence.input_ids == [1] * n_documents + [0] * padding


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(8)
    df = table(
        spark,
        [(i, "copy" if i % 3 == 0 else generate_text(rng, 20)) for i in range(300)],
    )
    expected = collect_sorted_rows(pack_documents(df, get_default_tokenizer_path(), 64))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                pack_documents(df.repartition(2), get_default_tokenizer_path(), 64)
            )
            == expected
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(table(spark, []), get_default_tokenizer_path()).collect() == []
    )
