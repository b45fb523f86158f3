"""Round-trip tests for token files against the ids produced by tokenizing each full text."""

import os
import random
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlens.llm.huffman import HuffmanCode, compute_code_lengths
from spendlens.llm.token_files import read_token_files, write_token_files
from spendlens.llm.tokenizing import Encoder
from tests.llm.corpus import documents, nulls_last, edge_case_documents, generate_text
from tests.support import assert_same_rows

END_ID = 2
EDGE_CASE_FRAGMENTS = [
    *"aZs1 \n.,!'\"<|>$)éÉÿµªß×Σİ語🙂 ̸́ \x1c\x00",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return (
        Encoder(tokenizer_file.read_text()),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=2,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string())[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts[1:])
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**4), min_size=1, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    feasible = (
        candidate
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    )
    assert (0.5**lengths).sum() <= 1
    assert 1 <= lengths.min() <= lengths.max() <= max_bits
    assert lengths @ counts == min(
        np.dot(candidate, sorted(counts, reverse=True)) for candidate in feasible
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([5, 6, 7, 8]), np.array([3, 1, 3, 2]))
    data, _ = code.encode(np.array([6, 8, 5, 7, 7]), np.array([0, 4, 5]))
    assert [f"{byte:08b}" for byte in data] == ["01011011", "10000000", "11100000"]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1),
    st.sampled_from([6, 11, 18]),
)
def test_decoding_can_start_at_any_codeword(sequences, max_bits):
    code = HuffmanCode(
        np.arange(40), compute_code_lengths(2 ** np.arange(40), max_bits)
    )
    ids = np.array(sum(sequences, []))
    counts = np.array(list(map(len, sequences)))
    offsets = np.cumsum([0, *counts])
    data, positions = code.encode(ids, offsets)
    assert code.decode(data, positions[offsets[:-1]], counts).tolist() == ids.tolist()
    assert (
        code.decode(data, positions[-2::-1], np.ones(len(ids), int)).tolist()
        == ids[::-1].tolist()
    )


def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, tokenizer_file, encoders
):
    rng, path = random.Random(9), tmp_path / "corpus"
    values = [
        *(
            (rng.randrange(2000), generate_text(rng, rng.randrange(300)))
            for _ in range(400)
        ),
        *edge_case_documents(),
    ]
    write_token_files(
        documents(spark, values),
        str(path),
        tokenizer_file,
        END_ID,
        max_code_bits=12,
        block_tokens=16,
    )
    results = read_token_files(spark, str(path)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in results],
        [(n, [*encoders[1](text), END_ID]) for n, text in values],
    )
    assert [row.start for row in results] == [
        0,
        *accumulate(len(row.ids) for row in results[:-1]),
    ]

    files = sorted((path / "documents").glob("*.parquet"))
    stored = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 1
    assert stored["doc_id"] == sorted((n for n, _ in values), key=nulls_last)
    assert stored["start"] == [row.start for row in results]
    assert sum(map(len, stored["bits"])) < sum(stored["n_tokens"])
    (last_row,) = read_token_files(
        spark, str(path), packed=True, where=f"start = {results[-1].start}"
    ).collect()
    assert np.frombuffer(last_row.ids, "<u4").tolist() == results[-1].ids


def test_empty_input(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, []), str(tmp_path / "corpus"), tokenizer_file, END_ID
    )
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []
