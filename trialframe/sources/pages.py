"""Landed page envelopes of the paged service, unwrapped into entity items.

An envelope is one JSON object per page: ``metadata``, ``pagination`` (``currentPage``, ``size``,
``totalPages``, ``totalElements``, ``sort``) and ``data``, the page's items. Unwrapping keeps the
page and position of every item, which together give source order (``_ord``); a page whose
``data`` is null or absent gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "study_key string, "
    "metadata struct<status:string,method:string,path:string,timestamp:string,"
    "error:struct<code:string,message:string,details:string>>, "
    "pagination struct<currentPage:bigint,size:bigint,totalPages:bigint,totalElements:bigint,"
    "sort:array<struct<property:string,direction:string>>>, "
    "data array<string>"
)


def read_envelopes(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Envelopes from JSON files (one per line, or one per file with ``multi_line``).

    Items are kept as their JSON text so that each entity's own reader decides their types.
    """
    return spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", multi_line).json(path)


def unwrap_pages(envelopes: DataFrame) -> DataFrame:
    """One row per item: ``study_key, page, position, _ord, item`` in page and position order."""
    size = F.coalesce(F.col("pagination.size"), F.lit(0))
    return envelopes.select(
        "study_key",
        F.coalesce(F.col("pagination.currentPage"), F.lit(0)).alias("page"),
        size.alias("_size"),
        F.posexplode("data").alias("position", "item"),
    ).select(
        "study_key",
        "page",
        F.col("position").cast("bigint").alias("position"),
        (F.col("page") * F.greatest(F.col("_size"), F.lit(1)) + F.col("position")).alias("_ord"),
        "item",
    )
