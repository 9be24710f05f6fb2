"""Strictly typed extraction of JSON values from variant columns, without implicit type coercion.

A regular JSON schema would coerce the number 5 to a string and make a type mismatch indistinguishable
from a missing field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_release_date


def is_json_blank(value: Column) -> Column:
    """Check whether the value is missing, JSON null or an empty string."""
    return F.coalesce(value.try_cast("string"), F.lit("")) == ""


def json_as(value: Column, sql_type: str) -> Column:
    """Cast to string, bigint, boolean or date, returning null for blank values or a JSON type mismatch."""
    if sql_type == "date":
        return parse_release_date(json_as(value, "string"))
    cast_value = value.try_cast(sql_type)
    type_matches = F.schema_of_variant(value) == sql_type.upper()
    return F.when(
        type_matches & (cast_value != "") if sql_type == "string" else type_matches,
        cast_value,
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(name.isin("object", "array", "string", "boolean"), name)
        .when(name == "void", "null")
        .otherwise("number")
    )
