"""Data-clarification queries (annotations) and their comment threads.

A query's state is decided by its comment with the highest ``sequence``; when several share it the
first of them in list order decides. This is evaluated inside each row's comment array with
higher-order functions, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATES = ("open", "closed", "unknown")


def deciding_comment(comments: Column) -> Column:
    """The first comment carrying the highest sequence; NULL for a null or empty list."""
    sequences = F.transform(comments, lambda c: c["sequence"])
    top = F.array_max(sequences)
    first = F.filter(comments, lambda c: c["sequence"] == top)
    return F.when(F.size(comments) > 0, F.get(first, 0))


def query_state(comments: Column) -> Column:
    """``unknown`` without comments, else ``closed`` if the deciding comment is closed, else ``open``."""
    decider = deciding_comment(comments)
    return (
        F.when(F.coalesce(F.size(comments), F.lit(0)) <= 0, "unknown")
        .when(decider["closed"] == F.lit(True), "closed")
        .otherwise("open")
    )


def open_queries(queries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Queries whose deciding comment is not closed, with that comment's sequence and status.

    ``keep`` names further columns of the queries to carry along.
    """
    decided = queries.withColumn("_d", deciding_comment(F.col("query_comments")))
    return decided.where(F.col("_d.closed") == F.lit(False)).select(
        "annotation_id",
        "study_key",
        "subject_key",
        "record_id",
        F.col("_d.sequence").alias("top_sequence"),
        F.col("_d.annotation_status").alias("annotation_status"),
        *keep,
    )


def query_state_counts(queries: DataFrame, studies: DataFrame) -> DataFrame:
    """Open, closed and unknown counts per study; studies without queries get zeros."""
    state = query_state(F.col("query_comments"))
    counts = queries.groupBy("study_key").agg(
        *[F.count_if(state == s).alias(f"{s}_count") for s in STATES]
    )
    out = studies.select("study_key").distinct().join(counts, "study_key", "left")
    return out.select(
        "study_key", *[F.coalesce(F.col(f"{s}_count"), F.lit(0)).cast("bigint").alias(f"{s}_count") for s in STATES]
    )


#: Upper bounds (days, inclusive) of the open-query age buckets; older queries fall in the last one.
AGE_BUCKETS = ((7, "open_0_7_days"), (30, "open_8_30_days"), (90, "open_31_90_days"))
OLDEST_BUCKET = "open_over_90_days"


def open_query_aging(queries: DataFrame, subjects: DataFrame, as_of) -> DataFrame:
    """Open data queries per study and site, counted by how many days they have been open.

    A query is open when its deciding comment is not closed (see :func:`query_state`). Its age is
    the number of calendar days from its creation to ``as_of``. The site is the site of the query's
    subject; queries whose subject is not listed fall under a NULL site. Subjects are reduced to
    one site per subject before the join, so repeated subject rows never multiply queries, and the
    counts are aggregated partially in every task, so a site holding most queries is not gathered
    whole in one task.
    """
    sites = subjects.groupBy("study_key", "subject_id").agg(F.min("site_id").alias("site_id"))
    open_now = queries.where(query_state(F.col("query_comments")) == "open").select(
        "study_key",
        "subject_id",
        "date_created",
        F.datediff(F.lit(as_of).cast("timestamp_ntz").cast("date"), F.col("date_created").cast("date")).alias("_age"),
    )
    age = F.col("_age")
    buckets, lower = [], None
    for upper, name in AGE_BUCKETS:
        inside = age <= upper if lower is None else (age > lower) & (age <= upper)
        buckets.append(F.count_if(inside).alias(name))
        lower = upper
    return (
        open_now.join(sites, ["study_key", "subject_id"], "left")
        .groupBy("study_key", "site_id")
        .agg(
            F.count("*").alias("open_count"),
            *buckets,
            F.count_if(age > lower).alias(OLDEST_BUCKET),
            F.min("date_created").alias("oldest_open_created"),
            F.max(age).alias("max_age_days"),
        )
    )


def flatten_comments(queries: DataFrame) -> DataFrame:
    """One row per query and comment with its 0-based list position; no comments gives one row."""
    return queries.select(
        "annotation_id",
        "study_key",
        "subject_key",
        F.posexplode_outer("query_comments").alias("position", "c"),
    ).select(
        "annotation_id",
        "study_key",
        "subject_key",
        F.col("position").cast("int").alias("position"),
        F.col("c.sequence").alias("sequence"),
        F.col("c.annotation_status").alias("annotation_status"),
        F.col("c.user").alias("user"),
        F.col("c.closed").alias("closed"),
        F.col("c.date").alias("date"),
    )
