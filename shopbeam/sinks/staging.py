"""Intermediate tables in the shared work area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopbeam.config import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    Rows that a later step reads more than once are then computed once, and
    losing an executor costs no earlier step.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
