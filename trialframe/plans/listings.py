"""Jobs over landed listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

from trialframe.operators.entity_json import ENTITIES
from trialframe.plans.common import table
from trialframe.session import run_dir
from trialframe.sources.listings import load_listings, page_items, typed_items


def _leaves(value: str, dtype: DataType, name: str) -> str:
    """SQL for the named value texts below a typed value, as an array of ``struct(field, value)``."""
    if isinstance(dtype, ArrayType):
        inner = _leaves("item", dtype.elementType, f"{name} || '[' || i || ']'")
        return f"flatten(transform({value}, (item, i) -> {inner}))"
    if isinstance(dtype, StructType):
        return f"concat({', '.join(_leaves(f'{value}.`{f.name}`', f.dataType, f"{name} || '.{f.name}'") for f in dtype)})"
    text = f"CAST({value} AS string)"
    if isinstance(dtype, TimestampNTZType):  # always with six digits after the point
        text = f"(substring({text}, 1, 19) || '.' || rpad(substring({text}, 21, 6), 6, '0'))"
    return f"array(named_struct('field', {name}, 'value', {text}))"


def value_rows(typed: DataFrame, entity: str) -> DataFrame:
    """One row per item and value of a loaded table; values in lists are named ``column[i].name``."""
    leaves = ", ".join(_leaves(f"`{f.name}`", f.dataType, f"'{f.name}'") for f in ENTITIES[entity].schema)
    return typed.select("page_id", "position", F.lit(entity).alias("entity"), F.expr(f"inline(concat({leaves}))"))


def listing_values(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the landed listing pages of all entities into typed tables, and list every value of every item.

    The tables go to ``target``, or to a folder of this run.
    """
    tables = load_listings(table(spark, data_dir, "listing_pages"), target or run_dir(spark, "listings"))
    values = None
    for name in ENTITIES:
        rows = value_rows(tables[name], name)
        values = rows if values is None else values.union(rows)
    return values


def listed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed visits of the landed listing pages, each with its page and its place there."""
    pages = table(spark, data_dir, "listing_pages").where(F.col("entity") == "visits")
    return typed_items(page_items(pages), "visits")[0]
