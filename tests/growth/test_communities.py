"""Test that query planning cost does not grow across community detection iterations."""

import re

from tests.growth.plans import plan_of
from tests.rows import at, make_event, make_input_df
from viewtally.models import communities


def test_size_estimates_do_not_compound_across_iterations(spark, monkeypatch):
    size_estimates = []
    best_communities = communities._best_communities

    def record_size_estimate(edges_df, side, other_side_df, *args):
        size_estimates.append(
            re.search(r"sizeInBytes=\S+ (\w+)", plan_of(other_side_df, "cost"))[0]
        )
        return best_communities(edges_df, side, other_side_df, *args)

    monkeypatch.setattr(communities, "_best_communities", record_size_estimate)
    rows = [
        make_event(f"v{user % 3}-{n}", at("10:00"), user=f"u{user}")
        for user in range(30)
        for n in range(4)
    ]
    communities_df = communities.detect_audience_communities(
        make_input_df(spark, "raw_events", rows)
    )
    assert communities_df.select("community_id").distinct().count() == 3
    assert len(size_estimates) >= 4 and all(
        re.fullmatch(r"sizeInBytes=[\d.]+ (B|KiB)", size) for size in size_estimates
    )
