"""Every query with a reference SQL file must exactly match DuckDB's result for that SQL."""

import importlib
from pathlib import Path

import pyarrow as pa
import pytest

from simmerpot import plans
from simmerpot.plans.cross_check import cross_check_sql
from tests.support import collect_rows, run_sql

QUERIES = [
    getattr(
        importlib.import_module(f"{plans.__name__}.{sql_path.parent.name}"),
        sql_path.stem,
    )
    for sql_path in sorted(Path(plans.__file__).parent.glob("*/*.sql"))
]


def normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring each engine's time zone label on timestamps."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir).toArrow()
    expected = run_sql(cross_check_sql(query), data_dir)

    assert normalized_schema(result) == normalized_schema(expected)
    assert collect_rows(result) == collect_rows(expected)
    assert expected.num_rows > 0 or tables == "empty_dir"
