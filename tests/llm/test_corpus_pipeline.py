"""Test the pipeline on a synthetic corpus with one injected defect per stage."""

import hashlib

import pytest

import corpus_pipeline
from hourloom.llm.bpe import decode_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = [(i, generate_text(i, 100)) for i in range(60)] + [
    (60, generate_text(60, 20_000))
]
TOXIC_DOCS = [
    (100 + i, f"{generate_text(100 + i, 100)} snarb snarb") for i in range(20)
]
PASSAGE = generate_text(200, 60)
QUESTION = generate_text(201, 20)
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{CLEAN_DOCS[1][1]} more"),
    (302, f"{generate_text(302, 90)} first\n{PASSAGE}"),
    (303, f"{PASSAGE}\nsecond {generate_text(303, 90)}"),
    (304, PASSAGE),
    (305, f"{generate_text(305, 90)} {QUESTION}"),
]


def table(spark, rows):
    return spark.createDataFrame(
        [(i, t, None, "web", t and len(t) or 0) for i, t in rows], SCHEMA
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, 1, int(i >= 100)) for i, _ in CLEAN_DOCS[::2] + TOXIC_DOCS[::2]]
    tables = {
        "documents": table(
            spark, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df = with_conflicting_columns(df, "score", "n_words", "ids")
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_removes_injected_defects_and_preserves_clean_documents(spark, data_dir):
    trimmed = [
        (302, f"{generate_text(302, 90)} first"),
        (303, f"second {generate_text(303, 90)}"),
    ]
    expected = [
        (i, text or "", len(text or ""))
        for i, text in [*CLEAN_DOCS, *trimmed, *set(EDGE_CASE_ROWS)]
    ]
    result = decode_ids(corpus_pipeline.run(spark, data_dir))
    assert collect_sorted_rows(
        result.select("doc_id", "decoded", "n_chars")
    ) == collect_sorted_rows(expected)


def test_tokenization_round_trips(spark, data_dir):
    rows = CLEAN_DOCS[-3:] + EDGE_CASE_ROWS
    result = corpus_pipeline.tokenize(spark, table(spark, rows), data_dir)
    expected = [
        (i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows
    ]
    assert collect_sorted_rows(
        result.select("doc_id", "decoded_sha256")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, data_dir, name):
    empty_df = table(spark, [])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(empty_df), data_dir
    )
    assert result.isEmpty()
    assert name == "bpe_encoding" or result.dtypes == empty_df.dtypes
