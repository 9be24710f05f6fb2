"""SQL ``MERGE`` (upsert) for plain Parquet tables.

The semantics follow the SQL statement:

* a target row that matches exactly one source row takes that row's update columns, including nulls;
* unmatched source rows are all inserted, even when they share a key;
* unmatched target rows are left unchanged;
* null keys never match, unless the rule sets ``nulls_match``;
* a target key that matches multiple source rows is a conflict.

A full outer join could do this in one step, but Spark can neither broadcast it nor split its skewed
partitions. Instead, each side is joined to a one-row-per-key aggregate of the other, and rows that
cannot match bypass the joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.keyed import lookup_join
from shelfcast.operators.partitions import read_affected_partitions
from shelfcast.schemas import require_columns
from shelfcast.session import observe_metrics
from shelfcast.sources.tables import Table


@dataclass(frozen=True)
class MergeRule:
    """The key columns to match ``on`` and the columns to ``update`` in a matched row."""

    on: Sequence[str]
    update: Sequence[str]
    nulls_match: bool = False

    def can_match(self) -> Column:
        """Return a predicate that is true when the merge key has no nulls or ``nulls_match`` is set."""
        return F.lit(True) if self.nulls_match else all_not_null(*self.on)


@dataclass(frozen=True)
class MergeResult:
    """Outcome counts for the rows a merge read. ``conflicts`` lists the keys that caused it to be ``refused``."""

    refused: bool
    updated_rows: int
    inserted_rows: int
    kept_rows: int
    conflicts: DataFrame

    @property
    def status(self) -> str:
        """The merge status, either 'merged' or 'refused'."""
        return "refused" if self.refused else "merged"


def merge_into(table: Table, source: DataFrame, rule: MergeRule) -> MergeResult:
    """Upsert ``source`` into ``table``. Any conflict aborts the whole merge and leaves the table unchanged.

    Conflicts are checked first, using only the keys, so an aborted merge writes nothing. For a partitioned table,
    the partition column must be derived from the merge key, and only the source's partitions are read and written.
    ``source`` is read several times, so checkpoint it if it is expensive to compute.
    """
    require_columns(
        dict(source.dtypes), table.columns, f"source for {table.folder.path}"
    )
    target = read_affected_partitions(table, source)
    conflicts = _find_conflicts(target, source, rule)
    if table.paths():
        if not conflicts.isEmpty():
            return MergeResult(True, 0, 0, target.count(), conflicts)
        updated = _apply_updates(target, source, rule)
        inserted = _find_unmatched_rows(source, target, rule)
        merged = updated.unionByName(inserted, allowMissingColumns=True)
    else:
        merged = source.selectExpr("*", "bigint(NULL) AS _source_rows")
    # Collect metrics in the write tasks, after the last shuffle, so stage retries do not double-count rows.
    merged, observation = observe_metrics(
        table.clustered(merged),
        updated="count_if(_source_rows = 1)",
        inserted="count_if(_source_rows IS NULL)",
        kept="count_if(_source_rows = 0)",
    )
    table.draft(merged.drop("_source_rows"), keep_other_partitions=True).publish()
    row_counts = observation.get
    return MergeResult(
        False,
        row_counts["updated"],
        row_counts["inserted"],
        row_counts["kept"],
        conflicts,
    )


def merge_outcomes(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge the non-conflicting rows instead of aborting, and label each row with its ``outcome``.

    Rows marked 'updated', 'kept' and 'inserted' make up the merged table. Rows marked 'held' are the
    conflicting source rows; the target rows they match are left unchanged.
    """
    require_columns(dict(source.dtypes), dict(target.dtypes), "merge source")
    updated = _apply_updates(target, source, rule)
    conflicting = lookup_join(
        source.filter(rule.can_match()),
        _find_conflicts(target, source, rule),
        rule.on,
        "left_semi",
    )
    return (
        updated.select(
            F.expr("if(_source_rows = 1, 'updated', 'kept') AS outcome"),
            *target.columns,
        )
        .unionByName(
            _find_unmatched_rows(source, target, rule).withColumn(
                "outcome", F.lit("inserted")
            )
        )
        .unionByName(conflicting.withColumn("outcome", F.lit("held")))
    )


def _apply_updates(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return all target rows with their match count in ``_source_rows``, updating those with exactly one match."""
    updates = (
        source.filter(rule.can_match())
        .groupBy(*rule.on)
        .agg(
            F.expr("count(*) AS _source_rows"),
            *(F.expr(f"first(`{name}`) AS `_new_{name}`") for name in rule.update),
        )
    )
    select_exprs = (
        (
            f"if(_source_rows = 1, `_new_{name}`, `{name}`) AS `{name}`"
            if name in rule.update
            else f"`{name}`"
        )
        for name in target.columns
    )
    joined = lookup_join(target.filter(rule.can_match()), updates, rule.on, "left")
    null_key_rows = target.filter(~rule.can_match()).selectExpr(
        "*", "0L AS _source_rows"
    )
    return joined.selectExpr(
        *select_exprs, "coalesce(_source_rows, 0) AS _source_rows"
    ).union(null_key_rows)


def _find_unmatched_rows(
    source: DataFrame, target: DataFrame, rule: MergeRule
) -> DataFrame:
    target_keys = target.filter(rule.can_match()).select(*rule.on).distinct()
    unmatched = lookup_join(
        source.filter(rule.can_match()), target_keys, rule.on, "left_anti"
    )
    return unmatched.union(source.filter(~rule.can_match()))


def _find_conflicts(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    keys = target.selectExpr(*rule.on, "true AS _is_stored").union(
        source.selectExpr(*rule.on, "false")
    )
    counts = F.expr("count_if(_is_stored) AS stored_rows"), F.expr(
        "count_if(NOT _is_stored) AS source_rows"
    )
    return (
        keys.filter(rule.can_match())
        .groupBy(*rule.on)
        .agg(*counts)
        .filter("stored_rows > 0 AND source_rows > 1")
    )
