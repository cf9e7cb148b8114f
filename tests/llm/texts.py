"""Synthetic documents for the corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "key row words count score kept ids bucket task draw record label rung node at length c0".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS\n",
    "İstanbul Straße ÉTÉ naïve é     \x1c 日本語 🙂 \x00 end",
    "x" * 3000,
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ka lo mi ren tu sha bel or ine da vo pli".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose column name collisions."""
    docs_df = table(spark, rows, "doc_id long, text string" + extra_fields)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Return rows covering each edge-case text, a very long text, a duplicate row, a duplicate id and a null id."""
    rng = random.Random(0)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(rng, long_text_words)], 1000)
    )
    duplicate_row = (2000, generate_text(rng, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2001, generate_text(rng, 60)),
        (2001, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
