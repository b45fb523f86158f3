"""End-to-end pipeline tests on a synthetic corpus with low-quality, duplicate and contaminated documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from spendlens.llm.core.staging import keep
from spendlens.llm.token_files import read_token_files
from tests.llm.corpus import documents, edge_case_documents, generate_text, words_of
from tests.support import create_dataframe, rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN = range(120)
JUNK = range(200, 240)
COPIES = range(300, 320)
LEAKS = range(400, 410)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(21)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30)
    texts = {n: generate_text(rng, rng.randrange(100, 200)) for n in CLEAN}
    texts |= {n: generate_text(rng, 150).upper().replace(" ", "!! ") for n in JUNK}
    texts |= {n: texts[n % 7] + " lo" * (n % 3) for n in COPIES}
    texts |= {
        n: f"{generate_text(rng, 60)} {benchmark_text} {generate_text(rng, 60)}"
        for n in LEAKS
    }
    tables = {
        "documents": create_dataframe(
            spark,
            SCHEMA,
            [(n, text, "xx", "abc"[n % 3], len(text)) for n, text in texts.items()],
        ),
        "labels": create_dataframe(
            spark,
            "doc_id bigint, quality int",
            [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK)],
        ),
        "benchmark": create_dataframe(
            spark, "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_produce_expected_output_and_match_full_run(spark, data_dir, tmp_path):
    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    input_rows = set(rows(docs))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir))
        assert set(rows(docs)) <= input_rows
        ids_by_stage.append(sorted(doc_id for (doc_id,) in rows(docs, "doc_id")))
    assert ids_by_stage[:3] == [[*CLEAN, *COPIES, *LEAKS], [*CLEAN, *LEAKS], [*CLEAN]]

    n_words = Counter()
    for source, text in rows(docs, "source", "text"):
        n_words[source] += len(words_of(text))
    assert [n_words[source] / n_words.total() for source in "abc"] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.001
    )

    index_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    assert [row.doc_id for row in index_df.orderBy("start").collect()] == ids_by_stage[
        3
    ]
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == len(
        ids_by_stage[3]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, data_dir, name):
    values = [
        (doc_id, text, None, None, None) for doc_id, text in edge_case_documents()
    ]
    result_df = STAGES[name](spark, documents(spark, values, SCHEMA), data_dir)
    actual = Counter(rows(result_df))
    if name == "token_output":
        assert Counter(row[0] for row in actual) == Counter(row[0] for row in values)
        return
    assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    expected = {
        "quality_classifier": [row for row in values if row in actual],
        "near_duplicates": {
            row for row in values if row[1] != "ONE" and row[0] != 2**63 - 1
        },
        "decontamination": values,
        "source_mixing": [row for row in values if words_of(row[1])],
    }
    assert actual == Counter(expected[name])


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, documents(spark, [], SCHEMA), data_dir).collect() == []
