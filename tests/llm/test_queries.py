import pytest

from seriesmill.llm import corpus, queries, queries_sql
from tests.helpers import assert_same_table, run_sql
from tests.llm.tables import create_documents_df, write_tables

JVM_ONLY_QUERIES = [
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.pseudonymized_texts,
]
OTHER_QUERIES = [
    queries.repeated_passages,
    queries.source_mixture,
    queries.importance_sample,
    queries.page_texts,
    queries.near_duplicate_groups,
    queries.document_languages,
]
SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir).toArrow(), run_sql(SQL_BY_QUERY[query], sample_dir)
    )


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + OTHER_QUERIES)
def test_empty_input_returns_no_rows_and_plans_avoid_banned_operators(
    spark, tmp_path, monkeypatch, query
):
    intermediate_dfs = []
    materialize = corpus.materialize
    monkeypatch.setattr(
        corpus,
        "materialize",
        lambda df, purpose: intermediate_dfs.append(df) or materialize(df, purpose),
    )
    result_df = query(spark, write_tables(tmp_path))
    assert result_df.collect() == []
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in [*intermediate_dfs, result_df]
    )
    banned_operators = [
        "Cartesian",
        "NestedLoop",
        *(["Python", "Arrow", "Pandas"] if query in JVM_ONLY_QUERIES else []),
    ]
    assert [operator for operator in banned_operators if operator in plans] == []


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a", "en"),
            (1, "b", "de"),
            (1, "b", "fr"),
            (1, None),
            (2, None),
            (None, "c"),
        ],
    )
    assert corpus.deduplicate_by_id(docs_df).columns == docs_df.columns
    assert sorted(row[:3] for row in corpus.deduplicate_by_id(docs_df).collect()) == [
        (1, "b", "fr"),
        (2, None, None),
    ]
