"""Each report with a DuckDB statement of its result equals that statement over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from helpers import duck_rows, plan_function, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "subtrack" / "plans" / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_duckdb_statement(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}" if scale != "odd" else str(Path(data_dir) / "odd")
    got = spark_rows(plan_function(name)(spark, tables))
    want = duck_rows((SQL_DIR / f"{name}.sql").read_text(), tables)
    assert len(got) == len(want)
    assert got == want
