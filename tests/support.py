"""Helpers to write input tables, run DuckDB over them and compare results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemill.sources import files
from tastemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_tables(folder, **tables):
    """Add one Parquet file of tuples to each named input table, and return the data folder."""
    for name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(","))
        schema = pa.schema({column: _ARROW_TYPES[kind] for column, kind in fields})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        target = Path(folder) / f"{name}.parquet"
        target.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, target / f"part-{len(list(target.iterdir())):03d}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir, sql):
    """Run SQL over a data folder's tables."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return pa.table(connection.sql(sql))


def sql_definition(job):
    """Find the SQL that states a job's result, or None."""
    module = f"{job.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), job.__name__.upper(), None
    )


def tuples(rows):
    """Turn a DataFrame, an Arrow table or any rows into a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Compare rows in any order, repeats included. Floats may differ in their last digits."""
    actual, expected = (
        sorted(tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_same, got, wanted)), f"{got} != {wanted}"
        assert len(got) == len(wanted)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, job, data_dir):
    """Compare a job's result with its SQL definition: names, types and rows."""
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, sql_definition(job))
    assert actual.schema.names == expected.schema.names
    assert _types(actual) == _types(expected)
    assert_same_rows(actual, expected)


def get_physical_plan(rows):
    """Return the text of a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


@contextmanager
def stop_at_publication(number, published=False):
    """Stop the block's job just before, or just after, its n-th transaction is published."""
    create_text, calls = files.create_text, []

    def create_or_stop(*arguments):
        calls.append(arguments)
        if len(calls) != number or published:
            create_text(*arguments)
        if len(calls) == number:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", create_or_stop)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def _types(table):
    # The two engines give a list's element different names.
    return [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]


def _is_same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
