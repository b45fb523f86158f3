"""Tests for segment-join line deduplication against brute-force pairwise edit distance."""

import random
import string
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import line_dedup
from spendlens.llm.core.arrays import lengths_to_offsets
from spendlens.llm.edit_distance import pairs_within_edits, within_edits
from tests.llm.corpus import components, documents, nulls_last, edge_case_documents
from tests.support import assert_same_rows, rows


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_symbol in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_symbol in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (first_symbol != second_symbol),
                )
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def brute_force_line_dedup(values, max_edits, min_length):
    def split_lines(text):
        return [line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")]

    first_seen = {}
    for doc_id, text in sorted(values, key=lambda row: nulls_last(row[0])):
        for line_number, line in enumerate(split_lines(text)):
            first_seen.setdefault(line, (nulls_last(doc_id), line_number, doc_id))
    pairs = combinations([line for line in first_seen if len(line) >= min_length], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits
    ]
    canonical = {
        line: min(map(first_seen.get, members))[:0:-1]
        for line, members in components(first_seen, edges).items()
    }
    for doc_id, text in values:
        removed = {
            n: canonical[line]
            for n, line in enumerate(split_lines(text))
            if line and canonical[line] != (doc_id, n)
        }
        deduped_text = "\n".join(
            line for n, line in enumerate((text or "").split("\n")) if n not in removed
        )
        yield doc_id, deduped_text, len(split_lines(text)) if text else 0, len(
            removed
        ), [(n, *canonical_location) for n, canonical_location in removed.items()]


@settings(deadline=None, max_examples=1500)
@given(
    st.text("ab", max_size=14),
    st.integers(0, 6),
    st.integers(0, 4),
    st.randoms(use_true_random=True),
)
def test_banded_edit_distance_matches_reference(line, n_edits, max_edits, rng):
    edited = apply_random_edits(rng, line, n_edits)
    assert within_edits(line, edited, max_edits) == (
        edit_distance(line, edited) <= max_edits
    )


@pytest.mark.parametrize(
    ("max_edits", "min_length", "chunk"),
    [(2, 16, 256), (3, 4, 3)],
    ids=["whole", "in tiles"],
)
def test_removed_lines_match_brute_force(
    large_spark, monkeypatch, max_edits, min_length, chunk
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_CHUNK", chunk)
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("abé ", k=rng.randrange(30))) for _ in range(40)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6))
        + rng.choice(["", "\r"])
        for _ in range(400)
    ]
    values = [
        *((n, "\n".join(lines[n::80])) for n in range(80)),
        *edge_case_documents(),
        (None, "\n".join(base_lines[:5])),
    ]
    results = line_dedup.deduplicate_lines(
        documents(large_spark, values), max_edits, min_length
    ).collect()
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.removed))) for row in results],
        brute_force_line_dedup(values, max_edits, min_length),
    )


def test_handles_long_line_edited_at_both_ends_and_high_frequency_line(spark):
    middle = "".join(random.Random(1).choices("abcdef", k=50_000))
    values = [
        (1, f"x{middle}y"),
        (2, f"{middle}z"),
        (3, f"uu{middle}vv"),
        *((n, "Sign up\n") for n in range(4, 3000)),
    ]
    deduped_df = line_dedup.deduplicate_lines(documents(spark, values))
    assert rows(deduped_df.filter("n_removed = 0"), "doc_id") == [(1,), (3,), (4,)]


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    hot_key_counts = []
    find_hot_keys = line_dedup._crowded
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(5000)]
    names += [f"{names[7][1:]}é", names[8][:5] + names[8][6:]]
    values = [
        (n, f"This page was last changed by {name}; write to us if it is wrong.")
        for n, name in enumerate(names)
    ]

    def spy_hot_keys(*args):
        hot_key_counts.append((hot_keys_df := find_hot_keys(*args)).count())
        return hot_keys_df

    monkeypatch.setattr(line_dedup, "_crowded", spy_hot_keys)
    duplicates_df = line_dedup.deduplicate_lines(documents(spark, values)).filter(
        "n_removed > 0"
    )
    assert rows(duplicates_df, "doc_id", "removed.kept_doc_id") == [
        (5000, [7]),
        (5001, [8]),
    ]
    assert hot_key_counts[0] > hot_key_counts[1] == 0


@pytest.mark.parametrize(
    ("session", "chunk"),
    [("spark", 256), ("large_spark", 2)],
    ids=["whole", "in tiles"],
)
def test_long_lines_allow_one_edit_per_twenty_words(
    request, monkeypatch, session, chunk
):
    # Synthetic lines of random letters, with word-level substitutions, insertions and deletions.
    monkeypatch.setattr(line_dedup, "_LINES_PER_CHUNK", chunk)
    rng, texts, edges = random.Random(7), [], []

    def generate_words(count):
        return [
            "".join(rng.choices(string.ascii_lowercase + "é🙂", k=rng.randrange(8, 25)))
            for _ in range(count)
        ]

    for n_words in [19, 20, 21, 39, 40, 41, 60, 97] * 12 + [250]:
        original = generate_words(n_words)
        for n_edits in (0, max(1, n_words // 20), n_words // 20 + 1):
            texts.append(edited := original.copy())
            for pos in sorted(rng.sample(range(n_words), n_edits), reverse=True):
                n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
                edited[pos : pos + n_deleted] = generate_words(n_inserted)
        for a, b in combinations(range(len(texts) - 3, len(texts)), 2):
            if (
                edit_distance(texts[a], texts[b])
                <= min(len(texts[a]), len(texts[b])) // 20
            ):
                edges.append((a, b))
    expected = [
        (n, [min(members)])
        for n, members in components(range(len(texts)), edges).items()
        if n != min(members)
    ]
    docs = documents(
        request.getfixturevalue(session), list(enumerate(map(" ".join, texts)))
    )
    duplicates_df = line_dedup.deduplicate_lines(docs).filter("n_removed > 0")
    assert sorted(rows(duplicates_df, "doc_id", "removed.kept_doc_id")) == sorted(
        expected
    )


@pytest.mark.parametrize("values", [[], [(1, " \n")]], ids=["no rows", "no lines"])
def test_empty_or_blank_input_is_unchanged(spark, values):
    assert (
        rows(line_dedup.deduplicate_lines(documents(spark, values)), "doc_id", "text")
        == values
    )


@pytest.mark.parametrize("most_edits", [0, 2, 15, 20])
def test_batched_edit_distance_matches_reference(most_edits):
    rng, lines = random.Random(most_edits), []
    for _ in range(1000):
        line = "".join(rng.choices("ab\0", k=rng.randrange(45)))
        lines += [
            line,
            apply_random_edits(rng, line, rng.randrange(2 * most_edits + 2)),
        ]
    first = np.arange(0, len(lines), 2)
    thresholds = np.array(rng.choices(range(most_edits + 1), k=len(lines) // 2))
    symbols = np.array(list(map(ord, "".join(lines))))
    offsets = lengths_to_offsets(np.array(list(map(len, lines))))
    expected = np.array(list(map(edit_distance, lines[::2], lines[1::2]))) <= thresholds
    assert (
        pairs_within_edits(symbols, offsets, first, first + 1, thresholds).tolist()
        == expected.tolist()
    )


def test_tiles_spanning_batches_are_connected_without_scalar_fallback(monkeypatch):
    monkeypatch.delattr("spendlens.llm.edit_distance.within_edits")
    lines = [
        {"key": n // 50, "tile": 1, "line_id": n, "line": "word " * 19 + str(n)}
        for n in range(200)
    ]
    batches = pa.Table.from_pylist(
        [line | {"indexed": True} for line in lines]
    ).to_batches(30)
    results = line_dedup._verify_tiles(
        iter(batches), partial(line_dedup._encode_words, words_per_edit=20)
    )
    edges = [
        edge
        for batch in results
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)
    ]
    assert edges == [(n, n + 1) for n in range(200) if n % 50 != 49]


def test_long_near_duplicates_with_sparse_edits_avoid_scalar_fallback(monkeypatch):
    monkeypatch.delattr("spendlens.llm.edit_distance.within_edits")
    line = np.arange(3000)
    edited = np.concatenate(
        [line[:500], [7], line[501:1500], line[1501:2500], [9], line[2500:]]
    )
    offsets = lengths_to_offsets(np.array([len(line), len(edited)]))
    assert pairs_within_edits(
        np.concatenate([line, edited]), offsets, *np.array([[0], [1], [3]])
    ).tolist() == [True]


def test_edit_distance_is_exact_for_very_long_lines():
    line = list(range(3000))
    edited = [-1, *line[1:1020], *line[1023:2046], -2, -3, *line[2046:-1], -4]
    assert [within_edits(line, edited, max_edits) for max_edits in (6, 7)] == [
        False,
        True,
    ]


def test_block_emits_keys_once_for_duplicate_lines():
    line = " ".join(f"word{i}" for i in range(60))
    single, repeated = (
        pa.record_batch({"identity": range(copies), "text": [line] * copies})
        for copies in (1, 500)
    )
    key_hashes = [
        line_dedup._build_line_block(docs, 2, 16, 20)["key_hash"].tolist()
        for docs in (single, repeated)
    ]
    assert key_hashes[0] == key_hashes[1]


def test_removes_exact_and_near_duplicates_across_blocks_without_reshuffling_keys(
    spark, monkeypatch
):
    # Synthetic lines of random letters, including some duplicate rows.
    monkeypatch.delattr("spendlens.llm.core.blocks.look_up")
    monkeypatch.setattr(line_dedup, "_BLOCK_BYTES", 400)
    rng = random.Random(11)
    base_lines = [
        "-" * 24,
        *("".join(rng.choices("abcé ", k=rng.randrange(10, 30))) for _ in range(25)),
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.choice([0, 0, 1, 2, 4]))
        for _ in range(300)
    ]
    values = [(n if n % 9 else None, "\n".join(lines[n::50])) for n in range(1, 18)]
    values += [(n, "\n".join(lines[n::50])) for n in range(49, 17, -1)] + values[
        5:12
    ] * 3
    results = line_dedup.deduplicate_lines(documents(spark, values)).collect()
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.removed))) for row in results],
        brute_force_line_dedup(values, 2, 16),
    )
