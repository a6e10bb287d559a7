"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, make_df

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count digest kept key kind label result row score size spans text_hash toxic window words".split()

# Null, empty, blank and very long texts, a duplicate row, one ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "twice the very same row"),
    (9004, "twice the very same row"),
    (9005, "one id with this text"),
    (9005, "and also with quite another"),
    (None, "a row without any id"),
    (None, None),
    (9006, "\x00 \U0001f9ea   ▁ İ ß"),
    (9007, "x" * 300_000),
    (9008, " ".join(f"w{i}" for i in range(200_000))),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a partitioned documents DataFrame with extra columns that collide with the operators' column names."""
    docs = make_df(spark, TABLES["documents"], rows).repartition(num_partitions)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, columns in TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(query))


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ne ri to mu sel kan dor pi lo",
) -> str:
    """Generate sentences of random pseudo-words."""
    sentences, parts = [], syllables.split()
    while num_words > 0:
        length = min(num_words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3, 4])))
            for _ in range(length)
        )
        sentences.append(f"{sentence.capitalize()}.")
        num_words -= length
    return " ".join(sentences)
