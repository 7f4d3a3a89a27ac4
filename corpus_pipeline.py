"""Build a training mixture from raw documents: select, deduplicate, decontaminate, pseudonymize and mix.

Each stage consumes the output of the previous one, and all but the last return the ``documents`` schema.
Rows with a null id are dropped, and the rest are deduplicated by id. Null or blank texts are dropped by the
first stage and never included in the mixture; the other stages pass them through. Other nulls are preserved,
extra columns are dropped, texts may have any length, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py <folder of tables> <new output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from seriesmill.llm import recipe
from seriesmill.llm.corpus import deduplicate_by_id, read_table, save_step
from seriesmill.llm.decontamination import measure_contamination
from seriesmill.llm.importance import select_by_importance
from seriesmill.llm.mixing import sample_mixture
from seriesmill.llm.near_duplicates import find_near_duplicates
from seriesmill.llm.surrogates import replace_personal_data
from seriesmill.session import build_session

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution."""
    docs = _normalize_documents(docs)
    return _exclude_rejected(
        docs,
        select_by_importance(docs, read_table(spark, sf_dir, "labels")).filter(
            "NOT selected"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    docs = _normalize_documents(docs)
    return _exclude_rejected(docs, find_near_duplicates(docs).filter("NOT kept"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    docs = _normalize_documents(docs)
    return _exclude_rejected(
        docs,
        measure_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogate values and recompute ``n_chars``."""
    pseudonymized = replace_personal_data(
        _normalize_documents(docs), recipe.get_surrogate_secret(spark)
    )
    return pseudonymized.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document. Texts are not truncated; ``n_taken`` is the word count used."""
    docs = _normalize_documents(docs)
    samples = sample_mixture(
        recipe.with_domain(docs), recipe.MIXTURE, max_epochs=recipe.MAX_EPOCHS
    )
    return docs.join(samples.drop("lang", "source"), "doc_id")


STAGES = [
    ("quality_classifier", select_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each result in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name)
    return docs


def _normalize_documents(df: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        df.select(*(col(name).cast(dtype) for name, dtype in DOCUMENT_COLUMNS.items()))
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    # Materialize the ids so Spark knows their size and shuffles the texts only if the ids are too large to broadcast.
    return docs.join(save_step(rejected.select("doc_id"), "rejected"), "doc_id", "anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a training mixture from raw documents."
    )
    parser.add_argument(
        "data",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
