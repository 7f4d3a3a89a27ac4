import random

import pytest

from seriesmill.llm.decontamination import measure_contamination
from tests.llm import brute_force
from tests.llm.tables import (
    BENCHMARK_SCHEMA,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    generate_words,
)

BENCHMARK_ITEM_WORDS = generate_words(1, 30)


def find_phrase_matches(words, phrase, slop):
    words_by_pos = dict(enumerate(words))
    for start in range(-slop, len(words)):
        offsets = [
            min(
                (
                    offset
                    for offset in range(slop + 1)
                    if words_by_pos.get(start + pos + offset) == term
                ),
                default=None,
            )
            for pos, term in enumerate(phrase)
        ]
        if phrase and None not in offsets and min(offsets) == 0:
            yield start, start + max(
                pos + offset for pos, offset in enumerate(offsets)
            ) + 1, max(offsets)


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    ngram = " ".join(BENCHMARK_ITEM_WORDS[3:16])
    benchmark_items = [
        (10, " ".join(BENCHMARK_ITEM_WORDS)),
        (9, ngram),
        (9, ngram),
        (2, "Été x2"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
    ]
    texts = {
        1: f"{ngram} {generate_text(2, 247)}",
        2: f"{ngram} {generate_text(2, 248)}",
        3: " ".join(BENCHMARK_ITEM_WORDS[:12]),
        4: "_, ".join(BENCHMARK_ITEM_WORDS).upper(),
        5: "été x2, Été X2; no id",
        6: None,
        7: "",
        8: f"{generate_text(3, 50_000)} {ngram} {ngram}",
    }
    rows = [*texts.items(), (4, texts[4]), (1, None), (None, ngram)]
    actual = collect_by_id(
        measure_contamination(
            create_documents_df(spark, rows),
            create_df(spark, BENCHMARK_SCHEMA, benchmark_items),
        )
    )
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == {
        doc_id: brute_force.contamination(text, benchmark_items)
        for doc_id, text in texts.items()
    }
    assert {doc_id for doc_id, row in actual.items() if row.contaminated} == {1, 4, 5}


def test_slop_matches_item_with_inserted_word(spark):
    docs_df = create_documents_df(
        spark,
        [
            (
                1,
                " ".join(
                    [*BENCHMARK_ITEM_WORDS[:7], "indeed", *BENCHMARK_ITEM_WORDS[7:14]]
                ),
            )
        ],
    )
    assert (
        measure_contamination(
            docs_df,
            create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(BENCHMARK_ITEM_WORDS))]),
            slop=1,
        )
        .first()
        .n_hit
        == 15
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = measure_contamination(
        create_documents_df(spark, [(1, "some words")]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert result_df.collect() == [(1, 2, 0, [], False)]
