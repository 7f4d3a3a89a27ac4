import pytest

import corpus_pipeline
from tests.llm.tables import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_tables,
)


def text(seed, n_words=200):
    return generate_text(seed, n_words, letters="abcd", longest=4)


# Synthetic email address for testing.
EMAIL_ADDRESS = "jo@mail.example.org"
CLEAN_ROWS = [(doc_id, text(doc_id), "en", "src1") for doc_id in range(20)]
INPUT_ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (None, text(50), "en", "src1"),
    (20, text(20, 30_000), None, None),
    (21, f"{text(21)} {EMAIL_ADDRESS}", "de", "src5"),
    (30, "BUY!! NOW!! " * 2_000, "en", "src1"),
    (31, None, "en", "src1"),
    (32, "", "en", "src1"),
    (40, text(3, 190), "en", "src2"),
    (41, f"{text(41)} {text(99, 20)}", "en", "src1"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [
        *((doc_id, 1, 0) for doc_id in range(15)),
        *((doc_id, 0, 0) for doc_id in (30, 31, 32)),
    ]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, text(99, 20))])
    docs_df = create_documents_df(spark, INPUT_ROWS)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs_df := spark.read.parquet(f"{data_dir}/{name}"))

    assert all(df.columns == DOCUMENTS_SCHEMA.names for df in stage_outputs[:-1])
    selected, deduplicated, decontaminated, redacted = map(
        collect_by_id, stage_outputs[:-1]
    )
    assert selected.keys() == {*range(22), 40, 41}
    assert deduplicated.keys() == selected.keys() - {40}
    assert redacted.keys() == decontaminated.keys() == deduplicated.keys() - {41}
    assert [
        doc_id
        for doc_id, row in redacted.items()
        if row.text != decontaminated[doc_id].text
    ] == [21]
    assert EMAIL_ADDRESS not in redacted[21].text and redacted[21].n_chars == len(
        redacted[21].text
    )

    mixture = stage_outputs[-1].collect()
    assert all(row.text == redacted[row.doc_id].text for row in mixture)
    assert sum(row.n_taken for row in mixture) == sum(
        len(row.text.split()) for row in redacted.values()
    )
    assert {row.doc_id for row in mixture if row.epoch == 1} == redacted.keys() - {20}


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES[1:],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, name, stage
):
    rows = [
        CLEAN_ROWS[0],
        CLEAN_ROWS[0],
        (None, text(1)),
        (2, None, None, None),
        (3, "", "en", "src1"),
        (4, text(4)),
    ]
    result_df = stage(spark, create_documents_df(spark, rows), write_tables(tmp_path))
    retained_df = result_df.filter("epoch = 0") if name == "mixing" else result_df
    assert collect_by_id(retained_df).keys() == (
        {0, 4} if name == "mixing" else {0, 2, 3, 4}
    )


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
