"""Helpers for inspecting the query plans of final and intermediate DataFrames."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def capture_materialized(monkeypatch, module) -> list[DataFrame]:
    """Patch ``module.materialize`` to record each input DataFrame in the returned list."""
    captured_dfs, materialize = [], module.materialize
    monkeypatch.setattr(
        module,
        "materialize",
        lambda rows: captured_dfs.append(rows) or materialize(rows),
    )
    return captured_dfs
