"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "anchor bucket count domain edges epoch host id kept kind n_tokens path row score start value words".split()


def table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, schema, rows):
    """Create a DataFrame, padding short rows with nulls and adding extra columns to expose name collisions."""
    arrow_table = table(schema, rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def create_documents_df(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def write_tables(data_dir, docs=(), labels=(), benchmark=(), pages=()):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (schema, rows) in (tables | {"pages": (PAGES_SCHEMA, pages)}).items():
        pq.write_table(table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(result, key="doc_id"):
    rows = result.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_words(seed, count, letters="abcdefghijklmnoprstu", longest=8):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(2, longest))) for _ in range(count)
    ]


def generate_text(seed, count, **options):
    return " ".join(generate_words(seed, count, **options))
