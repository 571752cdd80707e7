"""Shared steps of the corpus operators: documents in, intermediate tables, filters by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it again.

    Later steps then start from files that outlive a lost executor, and their planner knows the size.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled_join(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, by shuffling both.

    Spark would otherwise send one that looks small through the driver, whose memory doesn't grow with the corpus.
    """
    return left.join(right.hint("merge"), on, how)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``id`` and ``text``."""
    return docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))


def id_type(docs: DataFrame, id_col: str) -> str:
    return docs.schema[id_col].dataType.simpleString()


def row_key(id_: Column, content: Column) -> Column:
    """What tells rows apart where an id may stand for several contents; rows without an id come last."""
    return F.struct(id_.isNull().alias("without_id"), id_.alias("id"), content.alias("content"))


def without_rows(docs: DataFrame, dropped: DataFrame, key: Column) -> DataFrame:
    """The documents whose ``key`` isn't in the one-column table ``dropped``."""
    gone = dropped.toDF("__dropped")
    return shuffled_join(docs, gone, key == gone["__dropped"], "left_anti")
