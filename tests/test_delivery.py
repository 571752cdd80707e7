"""Deliveries that stop halfway, and jobs that are called again with their state folder."""

import os
import uuid

import pytest

from trialframe.operators.submissions import deliver, receipts
from trialframe.plans import writes


def logging_sender(folder, broken=()):
    """Notes every call in a file of its own, and fails for some batches."""
    os.makedirs(folder, exist_ok=True)

    def send(row):
        if row["batch_id"] in broken:
            raise RuntimeError("the service doesn't answer")
        with open(f"{folder}/{row['batch_id']}-{row['part']}-{uuid.uuid4().hex}", "w") as out:
            out.write(row["body"])
        return f"job {row['batch_id']}"

    return send


def calls(folder):
    return sorted(name.rsplit("-", 1)[0] for name in os.listdir(folder))


def test_a_delivery_that_stops_halfway_keeps_its_receipts(spark, scratch_dir):
    rows = [("S", f"b{i}", 0, "[{}]") for i in range(8)] + [("S", "b0", 1, "[{}]")]
    spark.createDataFrame(rows, "study_key string, batch_id string, part int, body string").coalesce(1).write.parquet(f"{scratch_dir}/outbox")
    sent = f"{scratch_dir}/sent"
    with pytest.raises(Exception, match="doesn't answer"):
        deliver(spark, f"{scratch_dir}/outbox", f"{scratch_dir}/receipts", logging_sender(sent, broken={"b5"}))
    first = calls(sent)
    kept = {f"{r.batch_id}-{r.part}" for r in receipts(spark, f"{scratch_dir}/receipts").collect()}
    assert 0 < len(first) < len(rows) and kept == set(first) and len(first) == len(kept)
    done = deliver(spark, f"{scratch_dir}/outbox", f"{scratch_dir}/receipts", logging_sender(sent))
    assert calls(sent) == sorted(f"{batch}-{part}" for _, batch, part, _ in rows)
    assert {(r.batch_id, r.part, r.receipt) for r in done.collect()} == {(b, p, f"job {b}") for _, b, p, _ in rows}


@pytest.mark.parametrize("job", [writes.submit_records, writes.record_update_submission, writes.subject_registration])
def test_a_second_call_sends_nothing_again(spark, sf_dir, scratch_dir, job):
    sender = logging_sender(f"{scratch_dir}/sent")
    first = sorted(map(str, job(spark, sf_dir, f"{scratch_dir}/state", sender).collect()))
    sent = calls(f"{scratch_dir}/sent")
    assert sent and len(set(sent)) == len(sent)
    assert sorted(map(str, job(spark, sf_dir, f"{scratch_dir}/state", sender).collect())) == first
    assert calls(f"{scratch_dir}/sent") == sent
