"""Test automaton-based contamination detection against brute-force n-gram matching. Benchmark items are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from spendlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import documents, edge_case_documents, generate_text, terms_of
from tests.support import create_dataframe, rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        terms = terms_of(item_text)
        ngram_size = min(window, len(terms))
        for start in range(len(terms) - ngram_size + 1 if terms else 0):
            item_ids_by_ngram[tuple(terms[start : start + ngram_size])].add(item_id)
    terms = terms_of(text)
    matched_positions = set()
    matched_ids = set()
    for ngram_size in set(map(len, item_ids_by_ngram)):
        for start in range(len(terms) - ngram_size + 1):
            if item_ids := item_ids_by_ngram.get(
                tuple(terms[start : start + ngram_size])
            ):
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.update(item_ids)
    return len(terms), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "automaton_bytes", [2**28, 100_000], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force_and_spans_index_original_text(
    spark, automaton_bytes
):
    rng = random.Random(2)
    items = [(n, generate_text(rng, rng.randrange(3, 25), 9)) for n in range(5, 20)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "any ID"),
        (7, "É é"),
        (30, None),
        (31, "?!"),
        (32, "one one"),
    ]
    texts = [
        generate_text(rng, rng.randrange(60), 9).replace(
            " ka", rng.choice([" KA", "\n--ka", "ka"])
        )
        for _ in range(150)
    ]
    data = [*enumerate(texts), *edge_case_documents()]
    result_df = find_contamination(
        documents(spark, data),
        create_dataframe(spark, ITEM_SCHEMA, items),
        4,
        ["text"],
        automaton_bytes,
    )
    results = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(data)
    for row in results:
        n_words, matched_positions, item_ids = brute_force_contamination(
            row.text, items, 4
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == matched_positions
        terms = terms_of(row.text)
        for span in row.spans:
            span_text = row.text[span.start : span.end]
            assert terms_of(span_text) == terms[span.first_word : span.end_word]
            assert terms_of(span_text[0]) and terms_of(span_text[-1])
    assert 20 < sum(row.n_hit > 0 for row in results) < 150


def test_matches_do_not_cross_benchmark_field_or_document_boundaries(spark):
    benchmark_df = create_dataframe(
        spark,
        "item_id string, question string, answer string",
        [("q", "red green", "blue black")],
    )
    texts = ["it is red", "green blue", "Blue, BLACK!", "bored green"]
    docs_df = (
        documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    )
    clean_df = drop_contaminated(
        docs_df, benchmark_df, item_texts=["question", "answer"]
    )
    assert rows(clean_df) == rows(docs_df.filter("doc_id != 2"))


def test_handles_empty_inputs(spark):
    empty_items_df = create_dataframe(spark, ITEM_SCHEMA, [])
    items_df = create_dataframe(spark, ITEM_SCHEMA, [(1, "word")])
    assert rows(
        find_contamination(documents(spark, [(1, "word")]), empty_items_df),
        "n_words",
        "n_hit",
    ) == [(1, 0)]
    assert find_contamination(documents(spark, []), items_df).collect() == []
