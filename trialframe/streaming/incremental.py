"""Incremental current-state load of records with Structured Streaming.

Landed record files are read as a stream; each micro-batch is upserted into the current-state
table (latest ``date_modified`` per ``record_id``) by :func:`trialframe.sinks.current_state.upsert_latest`.
Stream progress lives in the checkpoint folder, and because an upsert of the same rows changes
nothing, a micro-batch replayed after a failure neither loses nor doubles rows. Late rows with an
older version never replace a newer one, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialframe.sinks.current_state import read_current, upsert_latest

LOAD_COLUMNS = ["record_id", "study_key", "form_id", "subject_key", "record_status", "deleted", "date_modified",
                "record_data"]


def start_records_load(
    spark: SparkSession,
    source: str,
    schema: str,
    target: str,
    checkpoint: str,
    columns=LOAD_COLUMNS,
    files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the stream from the Parquet files under ``source`` into ``target``; returns the query."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source).select(*columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, target, columns=columns)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_records_incrementally(
    spark: SparkSession, source: str, schema: str, work: str, **kwargs
) -> DataFrame:
    """Run the stream until every available file is loaded and return the current-state table."""
    query = start_records_load(
        spark, source, schema, f"{work}/current", f"{work}/checkpoint", **kwargs
    )
    query.awaitTermination()
    return read_current(spark, f"{work}/current")
