"""Write requests: JSON payloads, per-batch outbox rows, and delivery with receipts.

Every delivered part gets its receipt at once, and parts that hold a receipt are skipped, so a batch is sent once
across restarts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.payload import payload_is_object
from trialframe.sinks.files import read_if_exists, shared_files


def _member(name: str, value: Column) -> Column:
    """``"name":<json value>`` text, NULL when the value is NULL."""
    encoded = F.to_json(F.struct(value.alias(name)))
    return F.when(value.isNotNull(), F.substr(encoded, F.lit(2), F.length(encoded) - 2))


def payload_json() -> Column:
    """Compact JSON write payload of one request.

    Members in order: ``formKey`` if the key is non-empty, else ``formId`` if given; ``data`` (the
    text unchanged when it is a JSON object, else ``{}``); the first given of ``subjectKey``,
    ``subjectId``, ``subjectOid``; ``siteName`` else ``siteId``; ``intervalName`` else
    ``intervalId``. Missing identifiers are left out; empty strings are kept.
    """
    form_key, form_id, data = F.col("form_key"), F.col("form_id"), F.col("data")
    form = F.when((form_key.isNotNull()) & (form_key != ""), _member("formKey", form_key)).otherwise(
        _member("formId", form_id)
    )
    body = F.concat(F.lit('"data":'), F.when(payload_is_object(data), data).otherwise(F.lit("{}")))
    subject = F.coalesce(
        _member("subjectKey", F.col("subject_key")),
        _member("subjectId", F.col("subject_id")),
        _member("subjectOid", F.col("subject_oid")),
    )
    site = F.coalesce(_member("siteName", F.col("site_name")), _member("siteId", F.col("site_id")))
    interval = F.coalesce(
        _member("intervalName", F.col("interval_name")), _member("intervalId", F.col("interval_id"))
    )
    return F.concat(F.lit("{"), F.concat_ws(",", form, body, subject, site, interval), F.lit("}"))


def build_submissions(submissions: DataFrame) -> DataFrame:
    """One payload per submission row."""
    return submissions.select("submission_id", "batch_id", "row_index", payload_json().alias("payload"))


def outbox(submissions: DataFrame, clean_batches: DataFrame, max_rows: int | None = None) -> DataFrame:
    """One row per accepted batch part: its payloads as one JSON array in ``row_index`` order.

    By default a batch is one part (``part`` 0), since a batch is one request to the service and
    batches are small by construction of the write API. With ``max_rows`` a batch is split by
    ``row_index`` into parts of at most ``max_rows`` rows with deterministic part numbers, so no
    task ever gathers more than ``max_rows`` payloads however large a batch grows. ``n_records``
    and ``email_notify`` (the first non-null one by ``row_index``) are per part.
    """
    if max_rows is not None and max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    part = (
        F.floor(F.col("row_index") / F.lit(max_rows)).cast("int") if max_rows is not None else F.lit(0)
    ).alias("part")
    rows = submissions.join(clean_batches.select("batch_id").distinct(), "batch_id", "left_semi")
    grouped = rows.groupBy("study_key", "batch_id", part).agg(
        F.count("*").alias("n_records"),
        F.array_sort(F.collect_list(F.struct("row_index", payload_json().alias("p")))).alias("_rows"),
        F.min(F.when(F.col("email_notify").isNotNull(), F.struct("row_index", "email_notify"))).alias("_email"),
    )
    return grouped.select(
        "study_key",
        "batch_id",
        "part",
        "n_records",
        F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["p"]), ","), F.lit("]")).alias("body"),
        F.col("_email.email_notify").alias("email_notify"),
    )


RECEIPT_SCHEMA = "study_key string, batch_id string, part int, receipt string, delivered_at timestamp_ntz"


def receipts(spark: SparkSession, receipts_path: str) -> DataFrame:
    """Every delivered batch part with its receipt, those of deliveries that stopped halfway included."""
    found = spark.createDataFrame([], RECEIPT_SCHEMA)
    for folder, fmt in (("table", "parquet"), ("log/*", "json")):
        part = read_if_exists(spark, f"{receipts_path}/{folder}", fmt, RECEIPT_SCHEMA)
        found = found if part is None else found.union(part)
    return found.where(F.col("receipt").isNotNull()).dropDuplicates(["batch_id", "part"])


def _send_batches(batches: Iterator[pa.RecordBatch], send: Callable[[dict], str], log: str) -> Iterator[pa.RecordBatch]:
    files, folder = shared_files(log)
    files.create_dir(folder)
    for row in (row for batch in batches for row in batch.to_pylist()):
        name = hashlib.sha256(json.dumps([row["batch_id"], row["part"]]).encode()).hexdigest()
        path = f"{folder}/{name}.json"
        if files.get_file_info(path).type == FileType.NotFound:
            receipt = {"study_key": row["study_key"], "batch_id": row["batch_id"], "part": row["part"], "receipt": send(row),
                       "delivered_at": dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")}
            with files.open_output_stream(f"{folder}/_{name}") as out:  # names with _ are not read
                out.write(json.dumps(receipt).encode())
            files.move(f"{folder}/_{name}", path)
        else:  # sent by an earlier attempt of this task
            with files.open_input_stream(path) as found:
                receipt = json.loads(found.read())
        receipt["delivered_at"] = dt.datetime.fromisoformat(receipt["delivered_at"])
        yield pa.RecordBatch.from_pylist([receipt], _RECEIPT)


_RECEIPT = pa.schema([("study_key", pa.string()), ("batch_id", pa.string()), ("part", pa.int32()), ("receipt", pa.string()),
                      ("delivered_at", pa.timestamp("us"))])


def deliver(
    spark: SparkSession,
    outbox_path: str,
    receipts_path: str,
    send: Callable[[dict], str],
) -> DataFrame:
    """Deliver every outbox batch part without a receipt through ``send``; returns all receipts, earlier ones included.

    ``send`` takes one outbox row as a dict and returns a receipt text (a job id, say). It runs in the executors, one call
    per part. Each receipt is stored as soon as ``send`` returns, in a file of its own below ``<receipts_path>/log``, so a
    delivery that stops halfway, or a task that is run again, sends only the rest. A part is sent twice only if its
    executor is lost between the two steps. A delivery that completes moves its receipts to ``<receipts_path>/table``.
    """
    box = spark.read.parquet(outbox_path)
    if "part" not in box.columns:
        box = box.withColumn("part", F.lit(0))
    rest = box.join(receipts(spark, receipts_path).select("batch_id", "part"), ["batch_id", "part"], "left_anti")
    log = f"{receipts_path}/log/{uuid.uuid4().hex}"
    rest.mapInArrow(partial(_send_batches, send=send, log=log), RECEIPT_SCHEMA).write.mode("append").parquet(f"{receipts_path}/table")
    files, folder = shared_files(log)
    if files.get_file_info(folder).type != FileType.NotFound:
        files.delete_dir(folder)  # this run's own files, now in the table
    return receipts(spark, receipts_path)
