import random

import numpy as np
import pytest

from seriesmill.llm import quantile_sketch, queries
from seriesmill.llm.quality_rules import apply_quality_rules
from tests.llm import brute_force
from tests.llm.tables import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_rows,
)


def test_merged_sketches_match_single_sketch_and_estimate_quantiles_within_error_bound(
    spark,
):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(1_700)]
    rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    rows = spark.createDataFrame(rows, "name string, part int, value double")
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(rows, ["name", "part"], "value"), ["name"]
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketch(rows, ["name"], "value").collect()
    )

    actual = quantile_sketch.estimate_quantiles(
        merged_df, ["name"], low=0.1, middle=0.5, high=0.99
    ).first()
    expected = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual.n == 2_000 and actual[2:] == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_computes_statistics_for_edge_case_rows(spark):
    five_gram = "a b c d e"
    texts = [
        None,
        "",
        " \n\x0b",
        "no\xa0break 😀 <é|#>",
        "a a a a a a",
        "x\nx\r\nx\n \n \nx",
        f"{five_gram} {generate_text(1, 40)} {five_gram}",
        f"{five_gram} {generate_text(1, 39)} {five_gram}",
        generate_text(2, 9),
        generate_text(2, 10),
        f"{generate_text(3, 60_000)}\n{generate_text(3, 500)}",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[6])]
    actual = apply_quality_rules(create_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            brute_force.compute_text_counts(dict(rows)[row.doc_id]).items()
            <= row.asDict().items()
        )
        assert not (row.kept and row.base_failed) and row.kept is not None


def test_query_matches_brute_force_counts_and_quality_labels(spark, sample_dir):
    actual = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        assert (
            brute_force.compute_text_counts(row["text"]).items()
            <= actual[row["doc_id"]].asDict().items()
        )
    labelled_rows = [
        (row["quality"], actual[row["doc_id"]])
        for row in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality and not row.base_failed
            ]
        )
        > 0.97
    )
    assert np.mean([row.kept for quality, row in labelled_rows if not quality]) < 0.05
