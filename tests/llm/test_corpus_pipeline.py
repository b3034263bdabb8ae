"""Tests for the corpus pipeline and its stages. The low-quality text and API key are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, losing_shuffle_output, collect_sorted_rows
from tillhouse.llm.queries import BYTE_TOKENIZER, tokenizer_file

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(60)}
PASSAGE = " ".join(CLEAN_TEXTS[2].split()[100:200])
INJECTED_TEXTS = {
    60: CLEAN_TEXTS[0],
    61: replace_random_words(CLEAN_TEXTS[1], 1, 3),
    62: f"{generate_text(62, 200)} {PASSAGE} {generate_text(162, 200)}",
    63: f"{generate_text(63, 300)} api_key=made-up-for-tests",
    **{
        doc_id: generate_text(doc_id, 300).replace(" ", " $$$ ")
        for doc_id in range(70, 80)
    },
}


def create_docs_df(spark, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_df(
        spark,
        schema,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_docs_df(spark, (CLEAN_TEXTS | INJECTED_TEXTS).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = create_df(
        spark, "doc_id bigint, quality int", [(doc_id, 1) for doc_id in range(30)]
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_packed_output_reflects_all_stages_despite_shuffle_loss(spark, corpus_dir):
    with losing_shuffle_output(spark):
        segments_df = corpus_pipeline.run(spark, corpus_dir)
    token_ids_by_doc = {}
    for doc_id, _, packed_ids in collect_sorted_rows(
        segments_df, "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(packed_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }

    assert texts.pop(63) == f"{generate_text(63, 300)} api_key=[SECRET]"
    deduped_text = texts.pop(62)
    assert (
        deduped_text.startswith(generate_text(62, 199))
        and 399 <= len(deduped_text.split()) < 420
    )
    assert texts == CLEAN_TEXTS


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("ngram_jaccard_join", [None, 1, 2, 3, 4]),
        ("substring_dedup", [None, 1, 2, 3, 4]),
        ("secret_scans", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows(spark, corpus_dir, name, kept):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, EDGE_CASE_TEXTS[-1]),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "kept", "component_id", "secrets", "ids"
    )
    result = STAGES[name](spark, docs, corpus_dir)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.select(*corpus_pipeline.COLUMNS).dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == kept


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name):
    assert STAGES[name](spark, create_docs_df(spark, []), corpus_dir).isEmpty()
