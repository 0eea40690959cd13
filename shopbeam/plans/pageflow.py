"""Page flow: visits, page-to-page jumps within sessions, and step conversion.

Every in-range action is a visit to its page, whatever its kind. Within a
session (a null session id is one session) actions are ordered by time, then
action id, then page id; each action and the next form a jump. Jumps are
formed before any page filter, so 1, 9, 2 holds no 1-2 jump. Conversion of a
step ``a -> b`` is ``floor(100 * jumps(a, b) / visits(a))``, where visits
include those that end a session.

The jump pairs come from ``operators.sequence.with_next``, which keeps a
session that holds a large share of all rows from landing in one task. Only
the four columns the pairing needs are read from the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopbeam.functions.actions import kind
from shopbeam.functions.timerange import (
    DEFAULT_END,
    DEFAULT_PATH,
    DEFAULT_START,
    action_time,
    in_range,
    parse_path,
)
from shopbeam.functions.wallclock import wall_clock_start
from shopbeam.operators.ranks import with_rank
from shopbeam.operators.sequence import with_next

CHUNK_UNIT = "minute"


def _visits(actions: DataFrame, start, end) -> DataFrame:
    t = action_time()
    return actions.where(in_range(t, start, end)).select(
        "session_id", "action_id", "page_id", t.alias("t")
    )


def _session_order() -> list[F.Column]:
    return [F.col("t").asc(), F.col("action_id").asc(), F.col("page_id").asc()]


def _moves(visits: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per visit: from_page and the next page of its session, null for the last
    (and day when ``by_day``, cutting sessions at midnight)."""
    group = ["session_id"]
    if by_day:
        visits = visits.withColumn("day", F.to_date("t"))
        group.append("day")
    paired = with_next(
        visits,
        group,
        _session_order(),
        wall_clock_start(F.col("t"), CHUNK_UNIT),
        ["page_id"],
    )
    keep = ["day"] if by_day else []
    return paired.select(*keep, F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))


def jumps(visits: DataFrame, by_day: bool = False) -> DataFrame:
    """One row per jump: from_page, to_page (and day when ``by_day``)."""
    return _moves(visits, by_day).where(F.col("to_page").isNotNull())


def _conversion(visits: DataFrame, by_day: bool = False) -> DataFrame:
    """Jumps, visits of the source page and percent of every observed page pair.

    Visits that end a session are counted as moves to no page, so a page's
    visits are the sum over its pairs and the log is read once.
    """
    page = ["day", "from_page"] if by_day else ["from_page"]
    counts = _moves(visits, by_day).groupBy(*page, "to_page").agg(F.count(F.lit(1)).alias("jump_count"))
    total = F.sum("jump_count").over(Window.partitionBy(*page)).alias("visit_count")
    return counts.select("*", total).where(F.col("to_page").isNotNull()).withColumn(
        "conversion_pct", F.expr("(100 * jump_count) div visit_count")
    ).select(*page, "to_page", "jump_count", "visit_count", "conversion_pct")


def page_visits(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Visits per page within the range."""
    return _visits(actions, start, end).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("visit_count")
    )


def page_transitions(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Jumps per observed (from_page, to_page)."""
    return jumps(_visits(actions, start, end)).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("jump_count")
    )


def path_steps(spark: SparkSession, path: Sequence[int] | str = DEFAULT_PATH) -> DataFrame:
    """The distinct adjacent pairs of a page path: from_page, to_page."""
    pages = parse_path(path)
    steps = sorted(set(zip(pages, pages[1:])))
    schema = T.StructType([
        T.StructField("from_page", T.LongType(), False),
        T.StructField("to_page", T.LongType(), False),
    ])
    return spark.createDataFrame(steps, schema)


def _named_steps(spark: SparkSession, paths: Mapping[str, Sequence[int] | str]) -> DataFrame:
    rows = []
    for name, path in paths.items():
        pages = parse_path(path)
        rows += [(name, a, b) for a, b in sorted(set(zip(pages, pages[1:])))]
    schema = T.StructType([
        T.StructField("path_name", T.StringType(), False),
        T.StructField("from_page", T.LongType(), False),
        T.StructField("to_page", T.LongType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def path_page_visits(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, path=DEFAULT_PATH
) -> DataFrame:
    """Visits to each distinct page of the path."""
    pages = sorted(set(parse_path(path)))
    return (
        _visits(actions, start, end)
        .where(F.col("page_id").isin(pages))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def path_step_jumps(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, path=DEFAULT_PATH
) -> DataFrame:
    """Jumps along each distinct step of the path; steps without jumps give no row."""
    # The path is a run parameter, so the step list is small and safe to broadcast.
    steps = F.broadcast(path_steps(actions.sparkSession, path))
    return (
        jumps(_visits(actions, start, end))
        .join(steps, ["from_page", "to_page"], "left_semi")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("jump_count"))
    )


def page_jump_conversion(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, path=DEFAULT_PATH
) -> DataFrame:
    """Single-step conversion along the path: jumps, visits of the source page, percent."""
    steps = F.broadcast(path_steps(actions.sparkSession, path))
    return _conversion(_visits(actions, start, end)).join(steps, ["from_page", "to_page"], "left_semi")


def conversion_lines(conversion: DataFrame) -> DataFrame:
    """Render conversion rows as text lines ``<from_page>-<to_page>:<conversion_pct>``."""
    return conversion.select(
        F.format_string("%d-%d:%d", "from_page", "to_page", "conversion_pct").alias("value")
    )


def page_pair_conversion(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Conversion of every observed page pair."""
    return _conversion(_visits(actions, start, end))


def page_jump_conversion_by_day(actions: DataFrame, path=DEFAULT_PATH) -> DataFrame:
    """Single-step conversion per calendar day of action time, sessions cut at midnight."""
    visits = _visits(actions, None, None).where(F.col("t").isNotNull())
    steps = F.broadcast(path_steps(actions.sparkSession, path))
    return _conversion(visits, by_day=True).join(steps, ["from_page", "to_page"], "left_semi").select(
        "day", "from_page", "to_page", "jump_count", "visit_count", "conversion_pct"
    )


def multi_path_conversion(
    actions: DataFrame,
    paths: Mapping[str, Sequence[int] | str],
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """Single-step conversion for several named paths from one pass over the jumps."""
    steps = F.broadcast(_named_steps(actions.sparkSession, paths))
    return _conversion(_visits(actions, start, end)).join(steps, ["from_page", "to_page"]).select(
        "path_name", "from_page", "to_page", "jump_count", "visit_count", "conversion_pct"
    )


def page_path_funnel(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, path=DEFAULT_PATH,
                     chunk_rows: int = 1000) -> DataFrame:
    """Per step of the path: sessions that visited its pages up to here in order, other pages in between allowed.

    A session is cut into chunks of ``chunk_rows`` visits. A chunk becomes an
    array that says, for every number of steps taken before it, how many are
    taken after it. Such arrays compose in order, again a thousand at a time,
    so no task holds more of a huge session than one chunk.
    """
    pages = parse_path(path)
    on_path = _visits(actions, start, end).where(F.col("page_id").isin(list(pages)))
    placed = with_rank(on_path, _session_order(), ["session_id"], "place", "visits")
    places = F.array(*[F.lit(p).cast("long") for p in pages])
    none_read = F.array(*[F.lit(k) for k in range(len(pages) + 1)])

    def visit(taken: F.Column, v: F.Column) -> F.Column:
        return F.transform(taken, lambda k: F.when(F.get(places, k) == v["page_id"], k + 1).otherwise(k))

    def then(taken: F.Column, c: F.Column) -> F.Column:
        return F.transform(taken, lambda k: F.get(c["steps"], k))

    def in_order(value: str, place: str, read) -> F.Column:
        return F.aggregate(F.array_sort(F.collect_list(F.struct(place, value))), none_read, read).alias("steps")

    chunks = placed.groupBy("session_id", F.expr(f"(place - 1) div {chunk_rows}").alias("chunk")).agg(
        in_order("page_id", "place", visit)
    )
    longest = placed.agg(F.max("visits")).first()[0] or 0
    while longest > chunk_rows:
        longest = -(-longest // chunk_rows)
        chunks = chunks.groupBy("session_id", F.expr(f"chunk div {chunk_rows}").alias("next")).agg(
            in_order("steps", "chunk", then)
        ).withColumnRenamed("next", "chunk")
    # At most one row per step from here on.
    reached = chunks.groupBy(F.get("steps", F.lit(0)).alias("taken")).agg(F.count(F.lit(1)).alias("sessions"))
    counts = reached.where("taken > 0").select(F.explode(F.sequence(F.lit(1), "taken")).alias("step"), "sessions")
    steps = actions.sparkSession.createDataFrame(list(enumerate(pages, 1)), "step int, page_id long")
    return steps.join(counts, "step", "left").groupBy("step", "page_id").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("session_count")
    )


def session_entry_exit(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per page: sessions entering on it, leaving from it, and single-row sessions on it.

    First and last rows come from min/max aggregates over (t, action_id,
    page_id), which Spark pre-aggregates in every task, so a huge session
    costs one row per task in the shuffle.
    """
    ordering = F.struct("t", "action_id", "page_id")
    per_session = _visits(actions, start, end).groupBy("session_id").agg(
        F.min(ordering)["page_id"].alias("first_page"),
        F.max(ordering)["page_id"].alias("last_page"),
        F.count(F.lit(1)).alias("rows"),
    )
    marks = per_session.select(
        F.explode(
            F.array(
                F.struct(F.col("first_page").alias("page_id"), F.lit(1).alias("e"), F.lit(0).alias("x"),
                         F.lit(0).alias("b")),
                F.struct(F.col("last_page").alias("page_id"), F.lit(0).alias("e"), F.lit(1).alias("x"),
                         (F.col("rows") == 1).cast("int").alias("b")),
            )
        ).alias("m")
    ).select("m.*")
    return marks.groupBy("page_id").agg(
        F.sum("e").cast("bigint").alias("entry_count"),
        F.sum("x").cast("bigint").alias("exit_count"),
        F.sum("b").cast("bigint").alias("bounce_count"),
    )


def session_summary(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per session: actions by kind, searches, distinct pages and time span."""
    t = action_time()
    rows = actions.where(in_range(t, start, end)).select(
        "session_id", "page_id", "search_keyword", kind().alias("kind"), t.alias("t")
    )
    k = F.col("kind")
    return (
        rows.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("action_count"),
            F.count_if(k == "click").alias("click_count"),
            F.count_if(k == "order").alias("order_count"),
            F.count_if(k == "pay").alias("pay_count"),
            F.count("search_keyword").alias("search_count"),
            F.countDistinct("page_id").alias("distinct_pages"),
            F.min("t").alias("first_time"),
            F.max("t").alias("last_time"),
        )
        .withColumn(
            "duration_seconds",
            F.expr("timestampdiff(SECOND, first_time, last_time)").cast("bigint"),
        )
    )
