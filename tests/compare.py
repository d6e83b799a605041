"""Helpers for comparing Spark results with DuckDB reference results over the same tables."""

import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketwave.sources.schemas import TABLE_SCHEMAS


def data_folder(scale_factor: str) -> str:
    """Return the path of the generated dataset with the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the panel tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stats(df: DataFrame) -> list[tuple[list[str], list[int]]]:
    """Return the partitioning keys and bytes per partition for every shuffle of an executed DataFrame."""
    stats = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            keys = re.findall(r"(\w+)#", node.outputPartitioning().toString())
            stats.append((keys, list(node.mapStats().get().bytesByPartitionId())))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return stats


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to mask rounding errors in sums."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column.cast(pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + float_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=tolerance,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
