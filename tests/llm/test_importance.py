import math

import numpy as np
import pytest

from seriesmill.llm.corpus import read_table
from seriesmill.llm.importance import gumbel_top_k, select_by_importance
from tests.llm.tables import (
    LABELS_SCHEMA,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    read_rows,
)


def test_separates_held_out_documents_by_quality(spark, sample_dir):
    train_labels_df = read_table(spark, sample_dir, "labels").filter("doc_id % 2 = 0")
    actual = collect_by_id(
        select_by_importance(
            read_table(spark, sample_dir, "documents"), train_labels_df
        )
    )
    held_out = [row for row in read_rows(sample_dir, "labels") if row["doc_id"] % 2]
    assert (
        np.mean([actual[row["doc_id"]].selected for row in held_out if row["quality"]])
        > 0.97
    )
    assert (
        np.mean(
            [actual[row["doc_id"]].selected for row in held_out if not row["quality"]]
        )
        < 0.2
    )


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id", f"id % 2 * {math.log(3)}D AS log_weight"
    )

    def sample_ids(df, seed):
        return set(collect_by_id(gumbel_top_k(df, 1_000, seed).filter("selected")))

    selected_ids = sample_ids(weights_df, 1)
    assert len(selected_ids) == 1_000 and np.mean(
        [doc_id % 2 for doc_id in selected_ids]
    ) == pytest.approx(0.75, abs=0.04)
    assert (
        selected_ids
        == sample_ids(weights_df.repartition(3), 1)
        != sample_ids(weights_df, 2)
    )


def test_handles_edge_case_rows(spark):
    high_quality_rows = [
        (doc_id, generate_text(doc_id, 300, letters="abc", longest=4))
        for doc_id in range(20)
    ]
    rows = [
        *high_quality_rows,
        high_quality_rows[0],
        (20, generate_text(20, 80_000, letters="abc", longest=4)),
        (None, high_quality_rows[0][1]),
    ]
    rows += [
        (30, None),
        (31, " \n"),
        (32, "buy " * 9_000),
        (33, generate_text(1, 9_000, letters="XY!", longest=3)),
    ]
    labels = [
        *((doc_id, 1, None) for doc_id in range(15)),
        (0, 1, 0),
        (16, None, None),
        (32, 0, 1),
        (33, 0, 0),
    ]
    labels += [(30, 0, 0), (None, 1, 0), (99, 1, 0)]
    actual = collect_by_id(
        select_by_importance(
            create_documents_df(spark, rows),
            create_df(spark, LABELS_SCHEMA, labels),
            max_target_docs=12,
        )
    )
    assert {doc_id for doc_id, row in actual.items() if not row.selected} == {
        30,
        31,
        32,
        33,
    }
    assert sorted(row.draw for row in actual.values()) == list(range(1, 26))
    assert (actual[20].n_grams, actual[30].log_weight) == (2 * 80_000 - 1, None)


def test_empty_target_set_selects_all_documents_with_text(spark):
    result_df = select_by_importance(
        create_documents_df(spark, [(1, "same"), (2, "same"), (3, None)]),
        create_df(spark, LABELS_SCHEMA, []),
    )
    assert sorted(result_df.select("doc_id", "log_weight", "selected").collect()) == [
        (1, 0, True),
        (2, 0, True),
        (3, None, False),
    ]
