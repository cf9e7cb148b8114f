"""Test the predefined queries against reference SQL, on sample documents plus edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS
from viewtally.llm import queries, statements

# Synthetic boundary cases for letter case, short texts, block splitting and repetition.
BOUNDARY_TEXTS = [
    "two words",
    "É a b",
    "é A B",
    "CC\n \nBY cc by-SA",
    "under the\nMIT license",
    "a a a a\na a a a\n \n ",
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATE_GROUPS),
        (queries.quality_rule_verdicts, statements.TEXT_COUNTS),
        (queries.license_labels, statements.LICENSE_LABELS),
    ],
    ids=["near_duplicates", "text_counts", "license_labels"],
)
def test_matches_sql(spark, small_dir, tmp_path, query, sql):
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2 + BOUNDARY_TEXTS, 1)
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(sql)
        assert_same_rows(
            query(spark, str(tmp_path)).select(expected.columns), expected.fetchall()
        )
