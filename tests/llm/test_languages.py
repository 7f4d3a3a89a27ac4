import zlib

import numpy as np
import pytest

from seriesmill.llm import languages, queries
from seriesmill.llm.languages import LanguageModel, fit_proportions, identify_languages
from tests.llm.tables import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_rows,
    write_tables,
)

ALPHABETS = {"aa": "abcdefg", "bb": "efghijkl", "ru": "абвгдеж"}
TRAINING_ROWS = [
    (0, generate_text(0, 4_000, letters=letters), lang)
    for lang, letters in ALPHABETS.items()
]


def generate_language_text(lang, n_words):
    return generate_text(n_words, n_words, letters=ALPHABETS[lang])


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_expectation_maximisation_finds_maximum_likelihood_proportions():
    likelihoods = np.array(
        [[1.0] * 70 + [0.05] * 30, [0.1] * 70 + [1.0] * 30], np.float32
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    best_proportion = grid[
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1])
        .sum(axis=1)
        .argmax(),
        0,
    ]
    proportions, _ = fit_proportions(
        likelihoods, np.array([100]), np.ones((2, 1), bool)
    )
    assert proportions[:, 0] == pytest.approx(
        [best_proportion, 1 - best_proportion], abs=0.01
    )


def test_handles_mixed_languages_and_edge_case_rows(spark):
    model = LanguageModel.fit(
        create_documents_df(
            spark, [*TRAINING_ROWS, (1, None, "mute"), (2, "unlabelled", None)]
        )
    )
    assert model.languages == ["aa", "bb", "ru"]
    rows = [
        (1, generate_language_text("aa", 200).upper(), "ru"),
        (2, f"{generate_language_text('aa', 90)}\n{generate_language_text('bb', 210)}"),
        (
            3,
            " ".join(
                [
                    generate_language_text("ru", 50_000),
                    generate_language_text("aa", 30_000),
                    generate_language_text("bb", 20_000),
                ]
            ),
        ),
        (4, f"{generate_language_text('bb', 300)} {generate_language_text('ru', 1)}"),
        (5, None),
        (6, "12 … €!"),
        (None, "жаба"),
    ]
    actual = identify_languages(
        create_documents_df(spark, [*rows, rows[0]]), model
    ).collect()
    assert len(actual) == 8
    assert {row.doc_id: dict(row.languages) for row in actual} == {
        1: {"aa": 1},
        2: pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.03),
        3: pytest.approx({"ru": 0.5, "aa": 0.3, "bb": 0.2}, abs=0.02),
        4: {"bb": 1},
        5: {},
        6: {},
        None: {"ru": 1},
    }
    predictions = {row.doc_id: (row.lang_pred, round(row.score, 1)) for row in actual}
    assert [predictions[doc_id] for doc_id in (1, 2, 5, 6)] == [
        ("aa", 1),
        ("bb", 0.7),
        ("und", 0),
        ("und", 0),
    ]


def test_model_without_languages_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert (
        identify_languages(docs_df, LanguageModel.fit(docs_df)).first().lang_pred
        == "und"
    )


def test_fit_raises_when_labels_exceed_max_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(create_documents_df(spark, TRAINING_ROWS))


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_language_text(lang := "ru" if is_held_out(doc_id) else "aa", 50),
            lang,
        )
        for doc_id in range(20)
    ]
    actual = collect_by_id(
        queries.document_languages(spark, write_tables(tmp_path, rows))
    )
    assert all(
        (row.held_out, row.lang_pred) == (is_held_out(doc_id), "aa")
        for doc_id, row in actual.items()
    )


def test_held_out_accuracy(spark, sample_dir):
    actual = collect_by_id(queries.document_languages(spark, sample_dir))
    held_out = [
        row for row in read_rows(sample_dir, "documents") if is_held_out(row["doc_id"])
    ]
    assert (
        np.mean([actual[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in actual.values())
