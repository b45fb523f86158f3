"""Integration tests that run the operators with production settings on the supplied tables."""

import html
import os
import re
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spendlens.llm import cli, quality, queries
from spendlens.llm.token_files import read_token_files
from tests.llm.corpus import terms_of, words_of
from tests.support import assert_same_rows, collect_as_dict, rows, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.contamination, queries.near_copies]
)
def test_results_match_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir)
    expected = run_sql(data_dir, queries.statement(query.__name__))
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())


def test_page_texts_extracts_article_content(spark, data_dir):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page_id: extract_article(markup)
        for page_id, markup in read_column_by_id(data_dir, "pages", "html").items()
    }
    assert (
        collect_as_dict(queries.page_texts(spark, data_dir), "page_id", "text")
        == expected
    )


def test_quality_model_is_accurate_on_held_out_labels(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    predicted = collect_as_dict(
        queries.quality_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert (
        np.mean([predicted[doc_id] == labels[doc_id] for doc_id in held_out_ids])
        >= 0.98
    )


def test_quality_model_save_and_load_preserves_scores(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    model_path = str(tmp_path / "model")
    model = queries.build_quality_model(spark, input_dir)
    docs = queries.read_table(spark, input_dir, "documents")
    model.save(spark, model_path)
    loaded = quality.FactorisationMachine.load(spark, model_path)
    assert rows(quality.score_quality(docs, loaded)) == rows(
        quality.score_quality(docs, model)
    )


def test_language_model_uses_training_split_and_beats_baseline(spark, data_dir):
    n_tokens = {
        n: len(words_of(text)) + 1
        for n, text in read_column_by_id(data_dir, "documents", "text").items()
    }
    scores = queries.language_model_scores(spark, data_dir).collect()
    train_ids = {
        doc_id for doc_id in n_tokens if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    assert {row.doc_id: row.n_known for row in scores if not row.held_out} == {
        n: n_tokens[n] for n in train_ids
    }
    assert {row.train_tokens for row in scores} == {sum(map(n_tokens.get, train_ids))}
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_language_model_uses_two_words_of_context(spark, tmp_path):
    held_out_ids = [n for n in range(100) if zlib.crc32(str(n).encode()) % 7 == 2]
    train_ids = [n for n in range(100) if n not in held_out_ids]
    # A bigram model cannot distinguish the two held-out texts.
    values = [
        *zip(train_ids[:20], ["a b c", "x b y"] * 10, strict=True),
        (held_out_ids[0], "a b c"),
        (held_out_ids[1], "a b y"),
    ]
    docs = spark.createDataFrame(values, "doc_id bigint, text string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    scores = collect_as_dict(
        queries.language_model_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert scores[held_out_ids[0]] > scores[held_out_ids[1]] + 0.5


def test_token_index_matches_full_text_tokenization(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, ids[:-1]), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
        strict=True,
    )
    assert_same_rows(queries.token_index(spark, data_dir).collect(), expected)


def test_license_findings_summarise_matches(spark, data_dir):
    findings_df = queries.license_findings(spark, data_dir)
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        padded_text = f" {' '.join(terms_of(text))} "
        matches = re.finditer(
            r"(?= (cc by|general public license|all rights reserved) )", padded_text
        )
        positions = [padded_text.count(" ", 0, match.start()) for match in matches]
        expected.append(
            (
                doc_id,
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
            )
        )
    assert_same_rows(
        rows(findings_df, "doc_id", "n_base", "first_word", "last_word"), expected
    )
    labels = set(rows(findings_df, "base_labels", "labels", "score"))
    assert {
        ("", "", 0),
        ("", "mit", 1),
        ("gpl", "gpl,gpl-3.0", 1),
        ("cc-by", "cc-by,cc-by-nc-4.0", 1),
    } <= labels


@pytest.mark.parametrize("query", [queries.contamination, queries.license_findings])
def test_scans_prune_columns_and_run_in_one_pass_without_shuffle(
    spark, data_dir, query
):
    plan = query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_writes_results_and_token_files(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    for job in ("contamination", "token_files"):
        cli.main([job, "--input", input_dir, "--output", str(tmp_path / job)])
    assert rows(spark.read.parquet(str(tmp_path / "contamination"))) == rows(
        queries.contamination(spark, input_dir)
    )
    tokens_df = read_token_files(spark, str(tmp_path / "token_files"))
    assert rows(tokens_df, "doc_id") == rows(
        queries.read_table(spark, input_dir, "documents"), "doc_id"
    )
