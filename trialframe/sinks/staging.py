"""Raw records as extracted, by study, load day and form.

Each extraction writes its records to a folder of its own below ``<path>/runs``, partitioned by study, day and form. Then
one file of rows appended to ``<path>/published``, one per extracted form, replaces what these forms had that day. So a stop in
between loses nothing, readers never see half an extraction, a form that has no records left is empty, and
other days stay as they are.
"""

from __future__ import annotations

import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators.loads import live_records
from trialframe.sinks.files import read_if_exists

PARTITIONS = ["study_key", "load_date", "form_id"]
_RECORDS = "record_id bigint, record_data string, study_key string, load_date date, form_id bigint"
_PUBLISHED = ("study_key string, form_id bigint, form_key string, load_date date, record_count bigint, run string, "
              "extraction_timestamp timestamp_ntz, published_at timestamp")
COLUMNS = ["load_date", "study_key", "form_id", "form_key", "record_id", "record_data", "record_count", "extraction_timestamp"]


class RawStaging:
    """The staged records below ``path``. Threads may stage different forms at once, but only one job may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._publishing = Lock()

    def stage(self, forms: DataFrame, current: DataFrame, load_date: str, extracted_at: str) -> DataFrame:
        """Replace the day's records of ``forms`` by their live ones in ``current``; returns each form's count."""
        run, day = uuid.uuid4().hex, F.lit(load_date).cast("date")
        folder = f"{self.path}/runs/run={run}"
        records = live_records(forms, current).withColumn("load_date", day)
        # Adaptive execution gathers small forms into few files and splits a very large form over several tasks.
        records.hint("rebalance", "study_key", "form_id").write.partitionBy(*PARTITIONS).parquet(folder)
        counts = self.spark.read.schema(_RECORDS).parquet(folder).groupBy("study_key", "form_id").agg(F.count("*").alias("record_count"))
        published = forms.select("study_key", "form_id", "form_key").join(counts, ["study_key", "form_id"], "left").select(
            "study_key", "form_id", "form_key", day.alias("load_date"), F.coalesce("record_count", F.lit(0)).alias("record_count"),
            F.lit(run).alias("run"), F.lit(extracted_at).cast("timestamp_ntz").alias("extraction_timestamp"), F.current_timestamp().alias("published_at"))
        with self._publishing:  # appends to one folder must not overlap
            published.coalesce(1).write.mode("append").parquet(f"{self.path}/published")
        return self.published(load_date).where(F.col("run") == run).select("study_key", "form_id", "record_count")

    def published(self, load_date: str) -> DataFrame:
        """The extraction that counts for each form of the day."""
        rows = read_if_exists(self.spark, f"{self.path}/published", schema=_PUBLISHED)
        if rows is None:
            return self.spark.createDataFrame([], _PUBLISHED)
        return rows.where(F.col("load_date") == F.lit(load_date).cast("date")).groupBy("study_key", "form_id").agg(
            F.max_by(F.struct("*"), F.struct("published_at", "run")).alias("_latest")).select("_latest.*")

    def read(self, load_date: str) -> DataFrame:
        """The day's records, each with its form's number of records."""
        published = self.published(load_date)
        runs = [row[0] for row in published.where("record_count > 0").select("run").distinct().collect()]
        if not runs:
            return self.spark.createDataFrame([], _RECORDS).join(published, PARTITIONS).select(*COLUMNS)
        records = self.spark.read.schema(f"{_RECORDS}, run string").option("basePath", f"{self.path}/runs").parquet(
            *[f"{self.path}/runs/run={run}" for run in runs])
        return records.where(F.col("load_date") == F.lit(load_date).cast("date")).join(published, [*PARTITIONS, "run"]).select(*COLUMNS)
