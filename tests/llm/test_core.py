"""Tests for tokenization, block packing, table staging and connected components."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.core import blocks
from spendlens.llm.core.components import connected_components
from spendlens.llm.core.staging import StagingArea, keep
from spendlens.llm.core.tasks import slice_batches
from spendlens.llm.core.words import alphanumeric, not_space, split_words
from tests.llm.corpus import components, terms_of, words_of
from tests.support import create_dataframe, rows

TEXTS = (
    st.none()
    | st.text("aAz09 \t\n\x00-é🙂", max_size=30)
    | st.text("ab", min_size=40, max_size=60)
    | st.text()
)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=2))
@pytest.mark.parametrize(
    ("is_word", "plain"), [(not_space, words_of), (alphanumeric, terms_of)]
)
def test_words_and_hashes_match_regex_tokenizer(is_word, plain, texts):
    words = split_words(pa.array(texts, pa.string())[1:], is_word)
    expected = [word for text in texts[1:] for word in plain(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(plain(text)) for text in texts[1:]]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["x" * size for size in (5, 500, 0, 60, 60, 60)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": [*texts, None]})], 100)
    ]
    assert sum(slices, []) == [*texts, None]
    assert all(sum(len(text or "") for text in batch[1:]) <= 100 for batch in slices)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_packed_integers_round_trip(int_lists):
    offsets = np.cumsum([0, *map(len, int_lists)])
    packed = blocks.pack("count", np.array(sum(int_lists, []), np.int64), offsets)
    assert [
        blocks.unpack("count", packed[i : i + 1]).tolist()
        for i in range(len(int_lists))
    ] == int_lists


def test_distinct_keys_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        blocks,
        "hash_rows",
        lambda first, second: ((first + second) % 3).view(np.uint64),
    )
    columns = list(np.random.default_rng(1).integers(0, 6, (2, 300)))
    distinct = blocks.DistinctKeys(columns)
    assert dict(zip(zip(*distinct.keys), distinct.sums(np.ones(300, int)))) == Counter(
        zip(*columns)
    )
    positions = blocks._positions(
        distinct.keys, [np.append(column, 7) for column in columns]
    )
    assert positions.tolist() == [*distinct.spread(np.arange(36)), 36]


@pytest.mark.parametrize(
    "links_per_task", [25, 10**6], ids=["contracted", "in one task"]
)
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    edges = [*zip(range(60), range(1, 61)), *((100, leaf) for leaf in range(101, 180))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    with StagingArea(spark) as staging:
        labels = rows(
            connected_components(
                staging,
                create_dataframe(spark, "a bigint, b bigint", edges),
                links_per_task,
            )
        )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert {
        node: nodes_by_component[component] for node, component in labels
    } == components(sum(edges, ()), edges)


def test_staging_cleanup_deletes_staged_tables_and_retains_persisted_tables(spark):
    original_cleanup_conf = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with pytest.raises(InterruptedError), StagingArea(spark) as staging:
        staged_df = staging.stage(spark.range(3))
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (staged_df, keep(staged_df))
        ]
        with pytest.raises(KeyError):
            staging.release(spark.read.parquet(str(files[1])))
        raise InterruptedError
    assert [file.exists() for file in files] == [False, True]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_cleanup_conf
    )
