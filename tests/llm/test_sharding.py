"""Test that shards are balanced, contain each row once, and are shuffled uniformly and deterministically."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit

from tests.llm.texts import make_documents_df, to_sorted_tuples, make_edge_case_rows
from viewtally.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_fisher_yates_matches_reference_implementation(spark):
    swap_indices_col = expr(
        "transform(sequence(0, 49), n -> pmod(xxhash64(id, n), n + 1))"
    )
    for actual, swap_indices in (
        spark.range(5)
        .select(fisher_yates(lit(50), col("id")), swap_indices_col)
        .collect()
    ):
        expected = list(range(50))
        for i, j in enumerate(swap_indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert actual == expected


def test_all_permutations_are_equally_likely(spark):
    permutations = spark.range(12_000).select(fisher_yates(lit(4), col("id"))).collect()
    counts = Counter(tuple(permutation) for (permutation,) in permutations)
    # 49.7 is the chi-square critical value for 23 degrees of freedom at p = 0.001.
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for count in counts.values()) < 49.7
    )


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, "same" if n % 3 else f"text {n}") for n in range(3001)]
    )
    baseline, repartitioned, reseeded = (
        shuffle_into_shards(df, 7, seed, bucket_rows=50)
        .select("doc_id", "shard", "slot")
        .collect()
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert sorted(baseline) == sorted(repartitioned) != sorted(reseeded)
    assert_balanced_and_contiguous(baseline, 7)
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.06


def test_edge_case_rows_and_exact_duplicates_are_written_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *[(7, "copy")] * 1500,
            *[(n, "other") for n in range(1500)],
        ],
    )
    stored_df = write_shards(
        docs_df.withColumn("slot", lit("stale")), f"{tmp_path}/shards", 3
    )
    assert to_sorted_tuples(stored_df.select(docs_df.columns)) == to_sorted_tuples(
        docs_df
    )
    rows = stored_df.collect()
    assert_balanced_and_contiguous(rows, 3)
    assert all(
        430 < count < 570
        for count in Counter(row.shard for row in rows if row.text == "copy").values()
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_fewer_rows_than_shards(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), f"{tmp_path}/shards", 16).count()
        == 0
    )
    rows = shuffle_into_shards(
        make_documents_df(spark, [(1, None), (2, "")]), 16
    ).collect()
    assert len(rows) == 2
    assert_balanced_and_contiguous(rows, 16)
