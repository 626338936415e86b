import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key _key _found _fields _identity hash count cell _cell _x group a.b".split()
)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents as (doc_id, text, lang, source) tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def on_sample(sample_dir):
    """Return a function that runs a DuckDB query against the sample documents."""
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture
def apply(spark):
    """Return a function that adds columns with colliding names, applies an operator and collects the rows as dicts.

    It checks that the row count and the extra columns are preserved, and keeps the input text as `original`.
    """

    def run(operator, rows, replaced=()):
        extra_columns = {
            name: F.lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *replaced)
        }
        result = operator(
            documents(spark, rows).withColumns(
                {**extra_columns, "original": F.col("text")}
            )
        )
        assert len(set(result.columns)) == len(result.columns)
        result_rows = result.toArrow().to_pylist()
        assert len(result_rows) == len(rows)
        assert all(
            row[name] == "extra"
            for row in result_rows
            for name in INTERNAL_COLUMN_NAMES
        )
        assert all(row[name] != "extra" for row in result_rows for name in replaced)
        return result_rows

    return run
