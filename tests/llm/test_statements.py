"""Tests that corpus queries expressible in SQL match their reference statements run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from marginbook.llm import queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "repeated_passages", "top_collocations", "embedding_clusters"],
)
def test_query_matches_reference_sql(spark, sample, corpus, name):
    texts = [
        *pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS * 2,
    ]
    data_dir = corpus(
        documents=make_document_rows(texts),
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
        embeddings=list(
            enumerate(
                [
                    *pq.read_table(f"{sample}/embeddings.parquet")[
                        "embedding"
                    ].to_pylist(),
                    None,
                ]
            )
        ),
    )
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(queries.statement(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
