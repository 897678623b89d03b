"""Test repeated-passage removal against a brute-force reference that tracks all seen substrings."""

import hashlib
import random
import re

import pytest

from tests.llm.support import generate_text, read_table_rows, table
from tests.support import assert_same_rows
from tradesift.llm.jobs import repeated_passages
from tradesift.llm.repeats import remove_repeats, remove_repeats_from_text


def reference_remove_repeats(rows, min_bytes):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - min_bytes + 1):
            if data[pos : pos + min_bytes] in seen:
                repeat_mask[pos : pos + min_bytes] = b"x" * min_bytes
            seen.add(data[pos : pos + min_bytes])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


def run_remove_repeats(df, *args, **kwargs):
    rows = remove_repeats(df, *args, **kwargs).collect()
    return sorted(
        (doc_id, size, list(map(tuple, spans)), kept_bytes)
        for doc_id, size, spans, kept_bytes in rows
    )


def test_job_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(rows, 100)
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(repeated_passages(spark, small_data).collect(), expected)


@pytest.mark.parametrize(
    "division", [{}, {"anchor_bytes": 5, "shard_bytes": 2000, "max_copies": 16}]
)
def test_removes_frequent_and_coincidental_repeats_regardless_of_sharding(
    spark, division
):
    rng = random.Random(9)
    passage = generate_text(rng, 12)
    line = "a common line"

    def generate_document():
        parts = [
            passage,
            line,
            generate_text(rng, 6),
            "".join(rng.choices("ab", k=150)),
            "xyz" * 15,
        ]
        return "".join(rng.sample(parts, rng.randint(1, 4)))

    doc_ids = rng.sample(range(-200, 200), 400)
    rows = [
        (doc_id, passage if doc_id % 3 == 0 else generate_document())
        for doc_id in doc_ids
    ]
    assert run_remove_repeats(table(spark, rows), 20, **division) == list(
        reference_remove_repeats(rows, 20)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    unique_text = generate_text(rng, 60, "b c d f g h")
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        unique_text[:100],
        unique_text[:99],
        unique_text[:100],
        "a" * 100_000,
        "b" * 101,
    ]
    texts += [
        unique_text[100:160],
        unique_text[160:220],
        unique_text[100:220],
        long_text + long_text[5:90_000],
    ]
    rows = list(enumerate(texts))
    expected = list(reference_remove_repeats(rows, 100))
    actual = run_remove_repeats(
        table(spark, [*rows, *[rows[2]] * 300, rows[4], (None, unique_text)])
    )
    assert actual == sorted([*expected, *[expected[2]] * 300, expected[4]])


def test_output_is_valid_utf8_and_preserves_other_columns(spark):
    # é and è share their first UTF-8 byte, so the repeated span ends mid-character.
    df = table(
        spark, enumerate(["0123456789é", "<0123456789è>", "0123456789", None, ""])
    )
    deduped_df = remove_repeats_from_text(df, 10)
    assert deduped_df.columns == df.columns
    assert sorted((row.doc_id, row.text, row.kept) for row in deduped_df.collect()) == [
        (0, "0123456789é", "extra"),
        (1, "<>", "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert run_remove_repeats(table(spark, [])) == []
