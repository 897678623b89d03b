"""Test each stage of the corpus pipeline on synthetic cases with known outcomes."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, table
from tradesift.llm.packing import get_default_tokenizer_path
from tradesift.sources.scratch import stage_as_parquet


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {i: generate_text(rng, 300) for i in range(30)}
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts |= {
        30: None,
        31: "",
        32: "1234 ?!",
        33: texts[0],
        34: long_text,
        35: f"{long_text} kalo",
    }
    texts |= {36: f"kalo {passage}. mi", 37: f"nupe\n{passage}! tu"}
    rows = [
        (i, text, "ka", f"source {i % 2}", len(text or "")) for i, text in texts.items()
    ]
    rows += [rows[1], (None, generate_text(rng, 50)), (38, generate_text(rng, 50))]
    df = input_df = table(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, stage_fn in STAGES:
        assert df.dtypes == input_df.dtypes
        df = stage_as_parquet(stage_fn(spark, df, "unused"))
        stage_outputs.append(df.collect())
    filtered, deduped, trimmed, mixed, pieces = stage_outputs

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert Counter(row[0] for row in rows) - count_ids(filtered) == Counter(
        [30, 31, 32]
    )
    assert count_ids(filtered) - count_ids(deduped) == Counter([1, None, 33, 35])
    assert count_ids(trimmed) == count_ids(deduped)
    assert {row[:2] for row in trimmed} - {row[:2] for row in deduped} == {
        (37, "nupe\n! tu")
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(trimmed) and max(count_ids(mixed).values()) == 2

    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    token_stream = np.frombuffer(b"".join(piece.ids for piece in sorted_pieces), "<u4")
    doc_token_ids = np.split(
        token_stream,
        np.cumsum([p.doc_tokens for p in sorted_pieces if p.start == 0])[:-1],
    )
    decoded = Tokenizer.from_file(get_default_tokenizer_path()).decode_batch(
        [ids[:-1] for ids in doc_token_ids]
    )
    assert sorted(decoded) == sorted(row.text for row in mixed)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
