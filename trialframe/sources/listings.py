"""Landed pages of the source's listings, loaded into one typed table per entity.

A page is a row with ``page_id``, ``entity``, ``study_key``, ``page`` (its number in its listing, from 0)
and ``body``, the answer's JSON text: ``pagination`` with ``totalPages``, and ``data``, the items. A listing
has the pages below ``totalPages``, or only the first one if that is missing; later ones are left over from an
earlier, longer answer. A page whose ``data`` is null or absent has no items.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators.entity_json import ENTITIES, Entity, normalize_entity

_PLACE = ("page_id", "page", "position")
REJECTS = "rejects"


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with their parsed ``data`` and the reason why a page as a whole is set aside."""
    body = pages.select("page_id", "entity", "study_key", "page", "body", F.try_parse_json("body").alias("parsed"))
    total = F.coalesce(F.try_variant_get("parsed", "$.pagination.totalPages", "bigint"), F.lit(1))
    data = F.try_variant_get("parsed", "$.data", "variant")
    kind = F.schema_of_variant("data")
    return body.withColumns({"data": data, "total": total}).withColumn(
        "reason", F.when(~F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False)), "malformed_page")
        .when(F.col("page") >= F.col("total"), "beyond_last_page")
        .when(~(kind.startswith("ARRAY") | kind.startswith("OBJECT") | (kind == "VOID")), "data_not_a_list"))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item: its page and position there (from 0), entity, study and the item as a variant."""
    items = F.coalesce(F.try_variant_get("data", "$", "array<variant>"),
                       F.when(F.schema_of_variant("data").startswith("OBJECT"), F.array("data")))
    return _parsed(pages).where(F.col("reason").isNull()).select(
        "page_id", "entity", "study_key", "page", F.posexplode(items).alias("position", "item")
    ).withColumn("position", F.col("position").cast("bigint"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that are set aside as a whole."""
    return _parsed(pages).where(F.col("reason").isNotNull()).select(
        "page_id", "page", F.lit(None).cast("bigint").alias("position"), "entity", F.col("body").alias("item"), "reason")


def typed_items(items: DataFrame, name: str, entity: Entity | None = None) -> tuple[DataFrame, DataFrame]:
    """An entity's typed rows with their places, and its rejected items with a reason.

    Users don't say which study they belong to, so theirs is that of the page.
    """
    keep = [*_PLACE, *(["study_key"] if name == "users" else [])]
    typed, rejects = normalize_entity(items.where(F.col("entity") == name), entity or ENTITIES[name], keep=keep)
    columns = [field.name for field in (entity or ENTITIES[name]).schema]
    return typed.select(*_PLACE, *columns), rejects.select(*_PLACE, F.lit(name).alias("entity"), "item", "reason")


def load_listings(pages: DataFrame, target: str, entities: dict[str, Entity] | None = None) -> dict[str, DataFrame]:
    """Write each entity's items to ``<target>/<entity>`` and what was set aside to ``<target>/rejects``.

    Every table replaces the one before. Pages are parsed once: their items are stored by entity below
    ``<target>/items``, and each typed table reads only its own. Pages of an entity that isn't declared are rejected.
    Returns the tables by name.
    """
    spark, entities = pages.sparkSession, entities or ENTITIES
    known = F.coalesce(F.col("entity").isin(*entities), F.lit(False))
    page_items(pages.where(known)).write.mode("overwrite").partitionBy("entity").parquet(f"{target}/items")
    schema = f"{', '.join(f'{name} bigint' for name in _PLACE)}, study_key string, item variant, entity string"
    items = spark.read.schema(schema).parquet(f"{target}/items")
    unknown = pages.where(~known).select("page_id", "page", F.lit(None).cast("bigint").alias("position"), "entity",
                                         F.col("body").alias("item"), F.lit("unknown_entity").alias("reason"))
    rejects = rejected_pages(pages.where(known)).union(unknown)
    tables = {}
    for name in entities:
        tables[name], rejected = typed_items(items, name, entities[name])
        rejects = rejects.union(rejected)
    tables[REJECTS] = rejects
    with ThreadPoolExecutor(max_workers=4) as pool:  # most tables are small
        list(pool.map(lambda name: tables[name].write.mode("overwrite").parquet(f"{target}/{name}"), tables))
    return {name: spark.read.parquet(f"{target}/{name}") for name in tables}
