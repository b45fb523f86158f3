"""Test documents and reference tokenizers. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

Document = tuple[int | None, str | None]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "identity",
        "document",
        "size",
        "score",
        "copies",
        "rank",
        "token",
        "component",
        "first",
        "place",
        "ticket",
    ),
    *(
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "phrases",
        "metadata",
        "label",
        "block",
        "start",
        "host",
        "_salt",
    ),
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random sentences with a Zipf-like word frequency distribution."""
    syllables = ("ka", "lo", "mi", "tré", "sun", "ßo", "ve", "ñi", "dor", "pa")
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return " ".join(word + rng.choice([*[""] * 10, ",", "."]) for word in words)


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents with null, empty, blank, very long and unusual text, and null, extreme and duplicate IDs."""
    long_text = generate_text(random.Random(first_id), 170_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "One",
        "ONE",
        "a b  c\x00d\x1fe",
        "İ ǅ ẞ É é 🙂 語",
        "x" * 70_000,
        long_text,
    ]
    return [
        *enumerate(texts, first_id),
        (None, "a row without any id at all"),
        (None, None),
        (-(2**63), "the same at both ends"),
        (2**63 - 1, "the same at both ends"),
        *[(first_id + 50, "a row that comes twice over")] * 2,
        (first_id + 50, "another text under that id"),
    ]


def documents(
    spark: SparkSession,
    data: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_dataframe(spark, schema, data)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
