"""Maintain the phrase table: every episode whose name has ever contained the configured phrase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import DEFAULT_PHRASE, names_phrase
from shelfcast.operators.merge import MergeResult, MergeRule, merge_into
from shelfcast.schemas import EPISODE_SCHEMA, EPISODE_DETAIL_COLUMNS
from shelfcast.session import checkpoint, create_small_df
from shelfcast.sources.namespaces import Namespace

EPISODE_MERGE_RULE = MergeRule(on=["id"], update=EPISODE_DETAIL_COLUMNS)
RUN_LOG_SCHEMA = {
    "run_no": "bigint",
    "status": "string",
    "phrase_table_version": "bigint",
}


class PhraseTable:
    """Manages the phrase table, created if needed, and its ``<table>_refused_ids`` report."""

    def __init__(
        self,
        namespace: Namespace,
        phrase: str = DEFAULT_PHRASE,
        table_name: str = "phrase_episodes",
    ):
        self.namespace = namespace
        self.phrase = phrase
        self.table_name = table_name
        self.table = namespace.table(table_name, EPISODE_SCHEMA)

    def merge(self, episodes: DataFrame) -> MergeResult:
        """Upsert the ``episodes`` whose name contains the phrase, updating every field. Rows are never deleted."""
        source = checkpoint(
            episodes.filter(names_phrase(self.phrase)).select(*EPISODE_SCHEMA)
        )
        result = merge_into(self.table, source, EPISODE_MERGE_RULE)
        self.namespace.report(
            f"{self.table_name}_refused_ids",
            result.conflicts,
            known_empty=not result.refused,
        )
        return result


class CatalogRunReplayer:
    """Replays catalog runs in order: overwrite the episodes table, merge into the phrase table, log the run.

    A rejected merge is logged and the replay continues. The log records the phrase table's version, so a
    restart can detect a merge that was committed but not logged. Repeating that merge would duplicate its
    episodes with a null id. The replayer must be the only writer to its namespace.
    """

    def __init__(self, namespace: Namespace, phrase: str = DEFAULT_PHRASE):
        self.spark = namespace.spark
        self.episodes = namespace.table("episodes", EPISODE_SCHEMA)
        self.phrases = PhraseTable(namespace, phrase)
        self.log = namespace.append_table("handled_runs", RUN_LOG_SCHEMA)

    def run(self, loads: DataFrame, stop_after: int | None = None) -> None:
        """Process the runs in ``loads`` after the last logged one, up to ``stop_after`` runs if given."""
        last_run, logged_version = (
            self.log.read().agg(F.max("run_no"), F.max("phrase_table_version")).first()
        )
        new_loads = (
            loads if last_run is None else loads.filter(F.col("run_no") > last_run)
        )
        pending_runs = sorted(
            run_no for (run_no,) in new_loads.select("run_no").distinct().collect()
        )[:stop_after]
        if pending_runs and self.phrases.table.version().number > (logged_version or 0):
            self._log_run(pending_runs.pop(0), "merged")
        for run_no in pending_runs:
            self.episodes.replace(
                loads.filter(F.col("run_no") == run_no).select(*EPISODE_SCHEMA)
            )
            self._log_run(run_no, self.phrases.merge(self.episodes.read()).status)

    def _log_run(self, run_no: int, status: str) -> None:
        entry = run_no, status, self.phrases.table.version().number
        self.log.append(create_small_df(self.spark, RUN_LOG_SCHEMA, [entry]))
