"""Views of ``episode_loads``, which holds a full snapshot of a show's episodes per catalogue run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.keyed import SizedLookup, latest_per_key
from shelfcast.schemas import EPISODE_DETAIL_COLUMNS


def current_rows(loads: DataFrame) -> DataFrame:
    """Return each show's rows from the latest run that loaded it."""
    latest_runs = SizedLookup(
        loads.groupBy("show_id").agg(F.max("run_no").alias("run_no"))
    )
    return latest_runs.join_onto(loads, ["show_id", "run_no"], "left_semi")


def deduplicate_episodes(loads: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_id`` per show, run and episode id, dropping null ids."""
    return latest_per_key(
        loads.filter("id IS NOT NULL"), ["show_id", "run_no", "id"], ["row_id"]
    )


def episode_timeline(loads: DataFrame) -> DataFrame:
    """Return each deduplicated episode row with its details from the show's previous and next runs.

    ``details`` is a struct of the episode's fields. ``prev_run_no`` and ``next_run_no`` are the show's
    adjacent runs, and ``prev_details`` and ``next_details`` are null if the episode is absent from that
    run. Partitions of both windows hold at most one row per catalogue run.
    """
    show_window = Window.partitionBy("show_id").orderBy("run_no")
    runs = (
        loads.select("show_id", "run_no")
        .distinct()
        .withColumns(
            {
                "prev_run_no": F.lag("run_no").over(show_window),
                "next_run_no": F.lead("run_no").over(show_window),
            }
        )
    )
    episodes = deduplicate_episodes(
        loads.select(
            "show_id",
            "run_no",
            "id",
            "row_id",
            F.struct(*EPISODE_DETAIL_COLUMNS).alias("details"),
        )
    )
    episode_window = Window.partitionBy("show_id", "id").orderBy("run_no")
    adjacent_details = {
        f"{prefix}_details": F.when(
            offset_fn("run_no").over(episode_window) == F.col(f"{prefix}_run_no"),
            offset_fn("details").over(episode_window),
        )
        for prefix, offset_fn in (("prev", F.lag), ("next", F.lead))
    }
    return (
        SizedLookup(runs)
        .join_onto(episodes, ["show_id", "run_no"])
        .withColumns(adjacent_details)
    )
