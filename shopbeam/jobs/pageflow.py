"""Page flow and session jobs over the page-action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopbeam.config import run_folder
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_PATH, DEFAULT_START, Condition
from shopbeam.plans import pageflow as P
from shopbeam.sinks.tables import write_lines
from shopbeam.sources.tables import read_actions

# Named paths of the multi-path report: the checkout funnel and a browsing loop.
DEFAULT_PATHS = {"checkout": "1,2,3,4,5,6,7", "browse": "2,4,2,8"}


def page_visits(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return P.page_visits(read_actions(spark, folder), start, end)


def page_transitions(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return P.page_transitions(read_actions(spark, folder), start, end)


def path_page_visits(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                     path=DEFAULT_PATH) -> DataFrame:
    return P.path_page_visits(read_actions(spark, folder), start, end, path)


def path_step_jumps(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                    path=DEFAULT_PATH) -> DataFrame:
    return P.path_step_jumps(read_actions(spark, folder), start, end, path)


def page_jump_conversion(
    spark: SparkSession, folder: str, condition: str | None = None, lines_folder: str | None = None
) -> DataFrame:
    """Conversion along the run's target page path, also written as text lines.

    ``condition`` is the run's JSON condition object (``startDate``,
    ``endDate``, ``targetPageFlow``). Lines ``<from>-<to>:<percent>`` go to
    ``lines_folder``, by default a fresh folder under the checkpoint root.
    """
    cond = Condition.from_json(condition) if condition else Condition()
    result = P.page_jump_conversion(read_actions(spark, folder), cond.start, cond.end, cond.path)
    out = run_folder(spark, "page_jump_conversion")
    # Store the few result rows once, so the lines and the returned rows
    # come from one computation.
    result.write.parquet(f"{out}/result")
    stored = spark.read.parquet(f"{out}/result")
    write_lines(P.conversion_lines(stored), lines_folder or f"{out}/lines")
    return stored


def page_pair_conversion(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return P.page_pair_conversion(read_actions(spark, folder), start, end)


def page_jump_conversion_by_day(spark: SparkSession, folder: str, path=DEFAULT_PATH) -> DataFrame:
    return P.page_jump_conversion_by_day(read_actions(spark, folder), path)


def multi_path_conversion(spark: SparkSession, folder: str, paths=None, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    return P.multi_path_conversion(read_actions(spark, folder), paths or DEFAULT_PATHS, start, end)


def session_entry_exit(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return P.session_entry_exit(read_actions(spark, folder), start, end)


def session_summary(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return P.session_summary(read_actions(spark, folder), start, end)


def page_path_funnel(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                     path=DEFAULT_PATH) -> DataFrame:
    return P.page_path_funnel(read_actions(spark, folder), start, end, path)
