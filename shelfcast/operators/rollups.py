"""The four rollups of units sold: by month, by line and brand, by brand and month, by line and month.

Labels are part of the grouping key but not of the id. Null keys form groups, and duplicate sale rows are counted.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sale_rows, units
from shelfcast.functions.keys import concat_id_digits
from shelfcast.functions.periods import sale_period
from shelfcast.schemas import BRAND_MONTH_TOTALS_SCHEMA

GROUP_COLUMNS = {
    "id_linha": "bigint",
    "linha": "string",
    "id_marca": "bigint",
    "marca": "string",
    "mes_venda": "bigint",
    "ano_venda": "bigint",
}
STACKED_SCHEMA = {
    "rollup_name": "string",
    "id": "bigint",
    **GROUP_COLUMNS,
    "qtd_venda": "bigint",
}
GROUPS_SCHEMA = {**STACKED_SCHEMA, "id_text": "string"}
REJECTED_SCHEMA = {
    "rollup_name": "string",
    "id_text": "string",
    **GROUP_COLUMNS,
    "qtd_venda": "bigint",
}

IS_REJECTED = "(id IS NULL AND id_text IS NOT NULL)"


@dataclass(frozen=True)
class Rollup:
    """A rollup table definition: its name and its columns in storage order."""

    name: str
    column_names: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        """The table schema, mapping column names to SQL types."""
        return {name: STACKED_SCHEMA[name] for name in self.column_names}

    @property
    def group_by(self) -> list[str]:
        """The grouping columns."""
        return [name for name in self.column_names if name in GROUP_COLUMNS]

    @property
    def by_month(self) -> bool:
        """Whether the rollup is grouped by sale month."""
        return "mes_venda" in self.column_names

    @property
    def owns_row(self) -> str:
        """The SQL predicate that selects this rollup's rows from a union of rollups."""
        return f"rollup_name = '{self.name}'"

    def id_text(self) -> Column:
        """Return the group id as a string of concatenated digits."""
        return concat_id_digits(
            [name for name in self.group_by if name.startswith("id_")], self.by_month
        )

    def table_rows(self, groups: DataFrame) -> DataFrame:
        """Select this rollup's rows from ``groups``, excluding rejected groups."""
        return groups.filter(f"{self.owns_row} AND NOT {IS_REJECTED}").selectExpr(
            *self.column_names
        )

    def totals(self, sales: DataFrame) -> DataFrame:
        """Recompute this rollup from ``sales``."""
        return self.table_rows(group_sales(sales, [self]))

    def stackable(self, rows: DataFrame) -> DataFrame:
        """Conform this rollup's ``rows`` to ``STACKED_SCHEMA``, filling missing columns with null."""
        exprs = {name: name for name in self.column_names} | {
            "rollup_name": f"'{self.name}'"
        }
        return rows.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
                for name, sql_type in STACKED_SCHEMA.items()
            )
        )


MONTH = Rollup("month", ("id", "qtd_venda", "mes_venda", "ano_venda"))
LINE_BRAND = Rollup(
    "line_brand", ("id", "id_linha", "linha", "id_marca", "marca", "qtd_venda")
)
BRAND_MONTH = Rollup("brand_month", tuple(BRAND_MONTH_TOTALS_SCHEMA))
LINE_MONTH = Rollup(
    "line_month", ("id", "id_linha", "linha", "mes_venda", "ano_venda", "qtd_venda")
)
ROLLUPS = (MONTH, LINE_BRAND, BRAND_MONTH, LINE_MONTH)


def get_rollups_by_name(names: Iterable[str]) -> list[Rollup]:
    """Return the named rollups, deduplicated. Raise ``ValueError`` if ``names`` is empty or has an unknown name."""
    rollups_by_name = {rollup.name: rollup for rollup in ROLLUPS}
    requested = list(dict.fromkeys(names))
    if not requested or not rollups_by_name.keys() >= set(requested):
        raise ValueError(
            f"choose one or more of {list(rollups_by_name)}, not {requested}"
        )
    return [rollups_by_name[name] for name in requested]


def group_sales(
    sales: DataFrame,
    rollups: Sequence[Rollup] = ROLLUPS,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``sales`` for all ``rollups`` in a single scan, shuffling only partial sums.

    Returns the ``GROUPS_SCHEMA`` columns, ``sale_rows`` and any additional sums or counts in ``further``. For multiple
    rollups, sales are pre-aggregated to the finest grain required, so only those sums are expanded per grouping set.
    Ids are built last, so string operations run per group rather than per sale.
    """
    grouping_columns = [
        name
        for name in GROUP_COLUMNS
        if any(name in rollup.group_by for rollup in rollups)
    ]
    groups = (
        sales.select("*", *sale_period())
        .groupBy(*grouping_columns)
        .agg(units(), sale_rows(), *further)
    )
    if len(rollups) == 1:
        groups, id_text = (
            groups.withColumn("rollup_name", F.lit(rollups[0].name)),
            rollups[0].id_text(),
        )
    else:
        # Keys can also be null in the data, so only the grouping id identifies a row's rollup.
        when_clauses = " ".join(
            f"WHEN {_grouping_id(rollup, grouping_columns)} THEN '{rollup.name}'"
            for rollup in rollups
        )
        sums = [
            F.sum(name).alias(name) for name in groups.columns[len(grouping_columns) :]
        ]
        grouping_sets = groups.groupingSets(
            [rollup.group_by for rollup in rollups], *grouping_columns
        )
        groups = grouping_sets.agg(
            F.expr(f"CASE grouping_id() {when_clauses} END AS rollup_name"), *sums
        )
        id_text = F.coalesce(
            *(F.when(F.expr(rollup.owns_row), rollup.id_text()) for rollup in rollups)
        )
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in GROUP_COLUMNS.items()
        if name not in grouping_columns
    )
    return groups.withColumn("id_text", id_text).selectExpr(
        "*", "try_cast(id_text AS bigint) AS id", *null_columns
    )


def add_up(
    totals: DataFrame, increments: DataFrame, measures: Sequence[str] = ("qtd_venda",)
) -> DataFrame:
    """Union both inputs and sum the ``measures``, grouping by all other columns. Null keys are treated as equal."""
    keys = [name for name in totals.columns if name not in measures]
    return (
        totals.unionByName(increments)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def union_rollups(tables: Mapping[Rollup, DataFrame]) -> DataFrame:
    """Union several rollup tables, with ``rollup_name`` identifying each row's source."""
    return reduce(
        DataFrame.unionByName,
        (rollup.stackable(rows) for rollup, rows in tables.items()),
    )


def rejected_groups(groups: DataFrame) -> DataFrame:
    """Return the groups rejected because their concatenated id cannot be cast to bigint."""
    return groups.filter(IS_REJECTED).select(*REJECTED_SCHEMA)


def _grouping_id(rollup: Rollup, columns: Sequence[str]) -> int:
    """Compute Spark's ``grouping_id`` for a rollup: a bitmask of the ``columns`` it does not group by."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in rollup.group_by
    )
