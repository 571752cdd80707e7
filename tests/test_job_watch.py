"""Job outcomes from a stream. The status answers are made up for the tests."""

import datetime as dt
import time

from trialframe.operators.summaries import job_outcomes
from trialframe.streaming.job_watch import watch_jobs

SCHEMA = "study_key string, batch_id string, state string, observed_at timestamp_ntz"


def land(spark, folder, rows):
    spark.createDataFrame([("S", *row) for row in rows], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows(spark, name, least):
    """A stream's rows once there are enough; timers keep it busy, so it is never done."""
    end = time.time() + 60
    while len(found := spark.table(name).collect()) < least and time.time() < end:
        time.sleep(0.5)
    return found


def test_jobs_are_decided_by_answers_and_by_the_clock(spark, scratch_dir):
    folder, start = f"{scratch_dir}/answers", dt.datetime(2026, 1, 1)
    at = lambda seconds: start + dt.timedelta(seconds=seconds, microseconds=5)
    old = [("done", "running", at(0)), ("done", "completed", at(299)), ("done", "FAILED", at(299.5)),
           ("late", None, at(0)), ("late", "RUNNING", at(300)), ("late", "COMPLETED", at(301)), ("slow", "x", at(0)), ("slow", "Failed", at(900))]
    expected = {(r.batch_id, r.final_state, r.decided_at, r.first_observed) for r in job_outcomes(spark.createDataFrame([("S", *r) for r in old], SCHEMA)).collect()}
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    land(spark, folder, [*old, ("quiet", "RUNNING", now)])
    stream = spark.readStream.schema(SCHEMA).parquet(folder)
    query = (watch_jobs(stream, timeout_seconds=300, grace_seconds=1).writeStream.format("memory").queryName("decided_jobs")
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(processingTime="1 second").start())
    soon = (watch_jobs(stream, timeout_seconds=2, grace_seconds=1).where("batch_id = 'quiet'").writeStream.format("memory").queryName("quiet_jobs")
            .option("checkpointLocation", f"{scratch_dir}/checkpoint2").trigger(processingTime="1 second").start())
    try:
        assert len(rows(spark, "decided_jobs", 3)) == 3
        land(spark, folder, [("done", "CANCELLED", at(1)), ("new", "COMPLETED", at(2))])  # the first is already decided
        got = [tuple(r)[1:] for r in rows(spark, "decided_jobs", 4)]
        assert len(got) == 4 and set(got) == expected | {("new", "COMPLETED", at(2), at(2))}
        quiet = rows(spark, "quiet_jobs", 1)
        assert [(r.final_state, r.decided_at) for r in quiet] == [("TIMED_OUT", now + dt.timedelta(seconds=2))]
    finally:
        query.stop()
        soon.stop()
