"""Line-brand totals with a composite key of both ids, so collisions, label variants and nulls cannot block a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import value_with_max_weight, sale_rows, units
from shelfcast.operators.merge import MergeResult, MergeRule, merge_into
from shelfcast.session import checkpoint
from shelfcast.sources.tables import Table

PAIR_KEYS = ["id_linha", "id_marca"]
PAIR_MERGE_RULE = MergeRule(on=PAIR_KEYS, update=["qtd_venda"], nulls_match=True)
PAIR_TOTALS_SCHEMA = {
    "id_linha": "bigint",
    "id_marca": "bigint",
    "linha": "string",
    "marca": "string",
    "qtd_venda": "bigint",
    "inserted_in": "bigint",
}


def merge_by_pair(table: Table, sales: DataFrame, merge_no: int) -> MergeResult:
    """Upsert the totals of all ``sales`` to date into a table with ``PAIR_TOTALS_SCHEMA``.

    New pairs are inserted with their most frequent labels and with ``inserted_in`` set to ``merge_no``.
    """
    label_totals = sales.groupingSets(
        [[*PAIR_KEYS, "linha"], [*PAIR_KEYS, "marca"]], *PAIR_KEYS, "linha", "marca"
    ).agg(units(), sale_rows(), F.expr("grouping(marca) = 0 AS by_brand_label"))
    pair_totals = label_totals.groupBy(*PAIR_KEYS).agg(
        value_with_max_weight("linha", "sale_rows").alias("linha"),
        value_with_max_weight("marca", "sale_rows").alias("marca"),
        F.expr("sum(qtd_venda) FILTER (WHERE by_brand_label) AS qtd_venda"),
        F.lit(merge_no).cast("bigint").alias("inserted_in"),
    )
    return merge_into(table, checkpoint(pair_totals), PAIR_MERGE_RULE)
