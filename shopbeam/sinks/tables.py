"""Table, JDBC and text-line sinks.

Result tables are written through the session catalog. When a location is
given the table's files live there (an external table); otherwise under the
session's warehouse. Appends add a run's rows under its task id, so a result
table keeps every run and a reader picks one run by that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _writer(df: DataFrame, mode: str, location: str | None):
    w = df.write.mode(mode).format("parquet")
    if location:
        w = w.option("path", location)
    return w


def _save(df: DataFrame, table: str, mode: str, location: str | None) -> DataFrame:
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        # An existing table keeps its own location; columns match by name.
        existing = spark.table(table).columns
        df.select(*existing).write.insertInto(table, overwrite=(mode == "overwrite"))
        spark.catalog.refreshTable(table)
    else:
        _writer(df, mode, location).saveAsTable(table)
    return spark.table(table)


def append_table(
    df: DataFrame, table: str, run_col: str, run_id: str, location: str | None = None
) -> DataFrame:
    """Append ``df`` to ``table`` and return the rows stored under ``run_col = run_id``."""
    return _save(df, table, "append", location).where(F.col(run_col) == F.lit(run_id))


def replace_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace the whole content of ``table`` with ``df`` and return the stored table."""
    return _save(df, table, "overwrite", location)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table over JDBC; Spark batches the inserts per task."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def write_lines(df: DataFrame, folder: str, column: str = "value") -> None:
    """Write one text line per row of ``column`` into ``folder``, replacing its content."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(folder)
