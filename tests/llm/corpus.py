"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "nor", "pli", "dü", "ost", "eb"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded \t and\r\n\nbroken\x0bup\x0c ",
    "no break here \x00 \x1c \x85 É é İ ß",
    "字符 🙂🙂 ▁marked <s> <0x41> #*$%&|<>",
    "x" * 5_000,
    "la " * 300,
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "digest",
    "bucket",
    "fingerprint",
    "component",
    "size",
    "copies",
    "host",
    "spans",
    "a.b`c",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(num_words: int, seed: object) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_document_rows(texts: list[str | None], num_sources: int = 3) -> list[tuple]:
    return [
        (i, text, "xx", f"source {i % num_sources}", len(text or ""))
        for i, text in enumerate(texts)
    ]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the named table's schema, padding short rows with nulls."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_corpus(data_dir, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return df.select(
        "*", *extra_columns, create_map(lit("key"), lit(1)).alias("mapping")
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, supporting nulls and values of any type."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
