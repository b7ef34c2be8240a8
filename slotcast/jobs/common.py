"""Shared plumbing of the ready-to-run jobs."""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from slotcast.session import run_dir
from slotcast.sources.tables import (
    ServiceSnapshot, TimetableTables, read_service_snapshot, read_table, read_timetable_tables,
    write_and_reload,
)


def timetable_tables(spark: SparkSession, tables_dir: str) -> TimetableTables:
    return read_timetable_tables(spark, tables_dir)


def service_snapshot(spark: SparkSession, tables_dir: str) -> ServiceSnapshot:
    return read_service_snapshot(spark, tables_dir)


def table(spark: SparkSession, tables_dir: str, name: str, ddl: str) -> DataFrame:
    return read_table(spark, tables_dir, name, ddl)


def persist(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a job's result as a new table and return the stored rows."""
    return write_and_reload(spark, df, run_dir(spark, job))


def _sql_file(name: str) -> str:
    return resources.files("slotcast.jobs").joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    """The DuckDB statement stored beside the jobs as `<name>.sql`.

    A statement may start with a `-- uses: a, b` line naming other stored
    statements; they become common table expressions of the same names.
    """
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_sql_file(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _sql_file(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_sql_file(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
