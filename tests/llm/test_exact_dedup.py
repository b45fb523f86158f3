"""Test tree-merge exact deduplication against an in-memory reference that groups by full text."""

import hashlib
import random
from collections import defaultdict

import pytest

from spendlens.llm.exact_dedup import find_exact_duplicates, tree_merge
from tests.llm.corpus import documents, ascii_lower, edge_case_documents
from tests.support import assert_same_rows, create_dataframe, rows


@pytest.mark.parametrize(
    ("stays", "choose", "fan_in_bits"), [("smallest", min, 1), ("largest", max, 2)]
)
def test_duplicate_groups_match_in_memory_reference(spark, stays, choose, fan_in_bits):
    rng = random.Random(1)
    texts = [
        rng.choice(["Hot", "hOT", "hot ", f"text {rng.randrange(400)}"])
        for _ in range(2000)
    ]
    data = [*enumerate(texts), *edge_case_documents(), (None, "hot")]
    ids_by_text = defaultdict(list)
    for doc_id, text in data:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id is not None and doc_id == keep_id,
                digest,
            )
            for doc_id in ids
        ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, data), stays, fan_in_bits).collect(),
        expected,
    )


def test_tree_merge_compares_full_fingerprint_on_digest_collision(spark):
    # Synthetic fingerprints that simulate a digest collision.
    fingerprint = bytes(44)
    colliding_fingerprint = bytes(43) + b"\x01"
    ranked_df = create_dataframe(
        spark,
        "fingerprint binary, rank bigint",
        [(fingerprint, 5), (colliding_fingerprint, 1), (fingerprint, 3)],
    )
    assert rows(tree_merge(ranked_df.repartition(3))) == [(fingerprint, 3, 2)]


def test_final_merge_level_is_balanced_across_partitions(spark):
    fingerprint_expr = "concat(unhex(sha2(string(if(id % 3 = 0, -1, id % 2000)), 256)), unhex(repeat('0', 24)))"
    ranked_df = spark.range(0, 18_000, numPartitions=16).selectExpr(
        f"{fingerprint_expr} AS fingerprint", "id AS rank"
    )
    partition_sizes = rows(
        tree_merge(ranked_df, 2)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert len(partition_sizes) == 16
    assert max(partition_sizes)[0] < 2 * 2001 / 16


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
