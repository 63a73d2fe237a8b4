"""Helpers for comparing results with each other and with their reference SQL definitions."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pytest import approx

from tests.support.tables import SCHEMAS
from touchledger.plans.definitions import build_query


def query_duckdb(dataset_dir, query):
    """Run a DuckDB query on a dataset's Parquet tables and return an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_name in SCHEMAS:
            path = Path(dataset_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(dataset_dir, query_name):
    """Run the named reference query on a dataset and return an Arrow table."""
    return query_duckdb(dataset_dir, build_query(query_name))


def rows_of(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*column_values), key=lambda row: [_sort_key(value) for value in row]
    )


def count_shuffled_rows(df, column):
    """Execute a DataFrame and sum the row counts of shuffle stages that output ``column``."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    plan = explain_output.getvalue()
    stage_outputs = dict(re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput (.*)", plan))
    stage_row_counts = re.findall(
        r"ShuffleQueryStage \((\d+)\).*rowCount=([\d.E+]+)", plan
    )
    return sum(
        float(count)
        for stage, count in stage_row_counts
        if f"{column}#" in stage_outputs[stage]
    )


def approx_rows(rows, rel):
    """Wrap each float in ``rows`` in ``pytest.approx`` with relative tolerance ``rel``."""
    return [
        tuple(
            approx(value, rel=rel) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def assert_same_rows(actual, expected, rounded=()):
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance for floating-point error. Those in ``rounded`` columns
    may differ by one in the fourth decimal place, since ties can round either way.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_normalise_type_name, actual.schema)) == list(
        map(_normalise_type_name, expected.schema)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual, expected = _cast_dates_to_string(actual), _cast_dates_to_string(expected)
    for row, expected_row in zip(
        rows_of(actual, *columns), rows_of(expected, *columns)
    ):
        for name, value, expected_value in zip(columns, row, expected_row):
            abs_tol = 1.01e-4 if name in rounded else 1e-9
            assert _values_match(
                value, expected_value, abs_tol
            ), f"{name} of {columns}: {row} is not {expected_row}"


def _cast_dates_to_string(table):
    """Cast date columns to strings, since a booking can run past Python's maximum year, 9999."""
    fields = [
        (c.name, pa.string() if pa.types.is_date(c.type) else c.type)
        for c in table.schema
    ]
    return table.cast(pa.schema(fields))


def _normalise_type_name(column):
    """Return the column's name and type name, ignoring integer width and decimal precision.

    DuckDB sums integers as 128-bit values, which are exported to Arrow as decimals.
    """
    data_type = column.type
    if pa.types.is_decimal(data_type):
        return column.name, (
            f"decimal with {data_type.scale} places" if data_type.scale else "integer"
        )
    return column.name, "integer" if pa.types.is_integer(data_type) else str(data_type)


def _values_match(actual, expected, abs_tol):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def _sort_key(value):
    # Offset values away from rounding boundaries, where floating-point error could reorder rows.
    return value is not None, (
        round(value + 1.2345e-8, 6) if isinstance(value, float) else value
    )
