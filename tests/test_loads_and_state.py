"""Daily extraction laws, current-state upserts and the streaming load."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialframe.operators import loads
from trialframe.plans import daily, reports
from trialframe.plans.common import current, forms_latest
from trialframe.sinks.current_state import read_current, unused_parts, upsert_latest
from trialframe.streaming.incremental import LOAD_COLUMNS, load_records_incrementally
from trialframe.plans.entities import RECORDS_SCHEMA, incremental_records_load


def test_daily_extraction_outcome_and_rerun(spark, sf_dir, scratch_dir):
    control = daily.landed_control(spark, sf_dir, f"{scratch_dir}/control")
    records = current(spark, sf_dir, ["record_id", "study_key", "form_id", "deleted", "record_data"])
    forms = forms_latest(spark, sf_dir)
    first = daily.run_extraction_day(spark, forms, records, control, f"{scratch_dir}/staging",
                                     f"{scratch_dir}/run1").toPandas()

    f = pd.read_parquet(f"{sf_dir}/forms.parquet").sort_values(["form_id", "revision", "date_modified", "form_key"])
    f = f.groupby("form_id").tail(1)
    lc = pd.read_parquet(f"{sf_dir}/load_control.parquet")
    day = lc[lc.load_date == pd.Timestamp("2026-06-14").date()]
    done = day[day.extraction_status == "SUCCESS"].sort_values("last_extracted").groupby("form_id").tail(1)
    done_counts = dict(zip(done.form_id, done.record_count))
    rec = pd.read_parquet(f"{sf_dir}/records.parquet").sort_values(["record_id", "date_modified"]).groupby("record_id").tail(1)
    live = rec[~rec.deleted].groupby("form_id").size().to_dict()
    todo = f[f.disabled.eq(False) & ~f.form_id.isin(done_counts)].sort_values("form_id")
    todo = todo.assign(n=todo.groupby("study_key").cumcount() + 1)
    batch = {r.form_id: (r.n + 19) // 20 for r in todo.itertuples()}
    got = {r.form_id: r for r in first.itertuples()}
    assert set(got) == set(f.form_id)
    for form_id, r in got.items():
        if form_id in done_counts:
            assert (r.extraction_status, r.record_count, r.batch_no) == ("SUCCESS", done_counts[form_id], None) or pd.isna(r.batch_no)
        elif form_id in batch:
            assert (r.extraction_status, r.record_count, r.batch_no) == ("SUCCESS", live.get(form_id, 0), batch[form_id])
        else:
            assert r.extraction_status == "PENDING" and pd.isna(r.record_count)

    before = control.read().count(), spark.read.parquet(f"{scratch_dir}/staging/published").count()
    again = daily.run_extraction_day(spark, forms, records, control, f"{scratch_dir}/staging", f"{scratch_dir}/run2")
    again.count()
    after = control.read().count(), spark.read.parquet(f"{scratch_dir}/staging/published").count()
    assert before == after


def test_control_snapshot_appends_once(spark, sf_dir, scratch_dir):
    control = daily.landed_control(spark, sf_dir, f"{scratch_dir}/control")
    forms = forms_latest(spark, sf_dir)
    rows = daily.materialize(loads.control_snapshot(forms, control.read(), "2026-06-15"), f"{scratch_dir}/a")
    assert rows.count() == forms.count()
    control.append(rows)
    assert loads.control_snapshot(forms, control.read(), "2026-06-15").count() == 0


def test_batches_of_twenty(spark):
    pending = spark.createDataFrame([("S", i, f"F{i}") for i in range(1, 42)], "study_key string, form_id long, form_key string")
    sizes = loads.number_batches(pending, 20).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [(r.batch_no, r["count"]) for r in sizes] == [(1, 20), (2, 20), (3, 1)]


def test_pending_status_rules(spark):
    rows = [("S", 1, "A", False, None), ("S", 2, "B", False, "FAILED"), ("S", 3, "C", False, "SUCCESS"),
            ("S", 4, "D", False, "success"), ("S", 5, "E", None, None), ("S", 6, "F", True, None)]
    control = spark.createDataFrame(rows, "study_key string, form_id long, form_key string, disabled boolean, "
                                          "extraction_status string").withColumn("load_date", F.lit("2026-06-14").cast("date"))
    got = sorted(r.form_id for r in loads.pending_forms(control, "2026-06-14").collect())
    assert got == [1, 2, 4]


def test_query_state_counts_sum_to_queries(spark, odd_dir):
    counts = reports.query_state_counts(spark, odd_dir).toPandas().set_index("study_key")
    queries = pd.read_parquet(f"{odd_dir}/queries.parquet").groupby("study_key").size()
    for study, n in queries.items():
        assert counts.loc[study, ["open_count", "closed_count", "unknown_count"]].sum() == n


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch_dir):
    schema = "record_id long, date_modified timestamp_ntz, v string"
    target = f"{scratch_dir}/t"
    first = spark.createDataFrame([(1, "2025-01-02", "b"), (1, "2025-01-01", "a"), (2, "2025-01-01", "x")],
                                  "record_id long, d string, v string").select(
        "record_id", F.col("d").cast("timestamp_ntz").alias("date_modified"), "v")
    upsert_latest(spark, first, target)
    late = spark.createDataFrame([(1, "2024-12-31", "old"), (2, "2025-02-01", "y"), (3, "2025-01-01", "z")],
                                 "record_id long, d string, v string").select(
        "record_id", F.col("d").cast("timestamp_ntz").alias("date_modified"), "v")
    upsert_latest(spark, late, target)
    upsert_latest(spark, late, target)
    got = {r.record_id: r.v for r in read_current(spark, target).collect()}
    assert got == {1: "b", 2: "y", 3: "z"}
    assert read_current(spark, target).schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()


def test_stream_restart_neither_loses_nor_doubles(spark, sf_dir, scratch_dir):
    records = spark.read.parquet(f"{sf_dir}/records.parquet")
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    # The first files hold the later versions of most records; older versions, repeats and new records land after a restart.
    early = records.where("date_modified > timestamp'2025-03-01' or record_id % 3 = 0").where("record_id % 7 != 0")
    early.repartition(3, "record_id").write.parquet(landing)
    first = load_records_incrementally(spark, landing, RECORDS_SCHEMA, work, files_per_trigger=1)
    assert first.count() == early.select("record_id").distinct().count()
    records.repartition(2).write.mode("append").parquet(landing)
    out = load_records_incrementally(spark, landing, RECORDS_SCHEMA, work, files_per_trigger=2)
    expected = current(spark, sf_dir, LOAD_COLUMNS).toPandas().sort_values("record_id").reset_index(drop=True)
    got = out.select(*LOAD_COLUMNS).toPandas().sort_values("record_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)


def test_a_later_run_loads_only_what_landed_since(spark, sf_dir, scratch_dir):
    records = spark.read.parquet(f"{sf_dir}/records.parquet")
    records.where("record_id % 2 = 0").write.parquet(f"{scratch_dir}/records.parquet")  # a folder of files
    half = incremental_records_load(spark, scratch_dir, f"{scratch_dir}/state").count()
    records.where("record_id % 2 = 1").write.mode("append").parquet(f"{scratch_dir}/records.parquet")
    out = incremental_records_load(spark, scratch_dir, f"{scratch_dir}/state")
    assert 0 < half < out.count() == records.select("record_id").distinct().count()
    assert out.exceptAll(current(spark, sf_dir, LOAD_COLUMNS)).count() == 0


def stamped(spark, rows):
    return spark.createDataFrame(rows, "record_id long, d string, v string").select(
        "record_id", F.col("d").cast("timestamp_ntz").alias("date_modified"), "v")


def test_a_stop_before_publishing_loses_nothing(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/t"
    upsert_latest(spark, stamped(spark, [(i, "2025-01-01", "a") for i in range(20)]), target)
    changes = stamped(spark, [(1, "2025-01-02", "b"), (30, "2025-01-01", "new")])
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: 1 / 0)  # the version row is never written
        with pytest.raises(ZeroDivisionError):
            upsert_latest(spark, changes, target)
    assert read_current(spark, target).where("v <> 'a'").count() == 0
    upsert_latest(spark, changes, target)
    assert sorted((r.record_id, r.v) for r in read_current(spark, target).where("v <> 'a'").collect()) == [(1, "b"), (30, "new")]


def test_small_upserts_leave_a_large_part_alone(spark, scratch_dir):
    target, expected = f"{scratch_dir}/t", {i: "a" for i in range(100)}
    upsert_latest(spark, stamped(spark, [(i, "2025-01-01", "a") for i in range(100)]), target)
    large = set(read_current(spark, target).inputFiles())
    for day in range(2, 8):
        rows = [(day * 10, f"2025-01-0{day}", f"v{day}"), (5, f"2025-01-0{day}", f"v{day}"), (day, "2024-01-01", "old"), (200 + day, "2025-01-01", "new")]
        upsert_latest(spark, stamped(spark, rows), target)
        expected |= {day * 10: f"v{day}", 5: f"v{day}", 200 + day: "new"}
    got = read_current(spark, target)
    assert {r.record_id: r.v for r in got.collect()} == expected and got.count() == len(expected)
    assert large <= set(got.inputFiles())
    assert len({os.path.dirname(f) for f in got.inputFiles()}) <= 4
    assert unused_parts(spark, target)


def test_an_upsert_moves_only_its_own_rows(spark, scratch_dir, monkeypatch):
    from trialframe.sinks import current_state

    target, read = f"{scratch_dir}/t", []
    upsert_latest(spark, stamped(spark, [(i, "2025-01-01", "a") for i in range(100)]), target)
    with monkeypatch.context() as watched:
        watched.setattr(current_state, "_live_rows", lambda *args: read.append(args))
        upsert_latest(spark, stamped(spark, [(1, "2024-01-01", "old"), (2, "2025-01-01", "same"), (3, "2025-01-02", "new")]), target)
    assert not read
    got = {r.record_id: r.v for r in read_current(spark, target).collect()}
    assert got == {i: "a" for i in range(100)} | {3: "new"}


def test_rows_written_by_many_upserts_grow_with_their_input():
    from trialframe.sinks.current_state import first_to_merge

    # Merges of the whole table triple it each time, so they write 1.5 times its rows at most; small batches are merged once more before.
    for batch, most in ((200_000, 2.5), (20_000, 3.5)):
        for upserts in (10, 100, 1000):
            parts, written = [], 0
            for _ in range(upserts):
                parts.append(batch)
                first = first_to_merge(parts)
                written += batch + (sum(parts[first:]) if first < len(parts) - 1 else 0)
                parts[first:] = [sum(parts[first:])]
            assert sum(parts) == batch * upserts and written <= most * sum(parts)


def test_job_outcome_rules(spark):
    from trialframe.operators.summaries import job_outcomes

    t0 = "2026-01-01 00:00:00"
    # Made-up status observations: (batch, state, seconds after t0).
    obs = [("done", "PROCESSING", 0), ("done", "completed", 10), ("done", "FAILED", 20),
           ("late", "PROCESSING", 0), ("late", "COMPLETE", 300), ("late", "COMPLETED", 305),
           ("fail", "PENDING", 0), ("fail", "Failed", 5),
           ("wait", "PROCESSING", 0), ("wait", "PROCESSING", 299)]
    df = spark.createDataFrame(obs, "batch_id string, state string, s int").select(
        "batch_id", "state", (F.lit(t0).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("s"))).alias("observed_at"))
    got = {r.batch_id: (r.final_state, r.timed_out, r.succeeded) for r in job_outcomes(df).collect()}
    assert got == {"done": ("COMPLETED", False, True), "late": ("TIMED_OUT", True, False),
                   "fail": ("FAILED", False, False), "wait": ("RUNNING", False, False)}


def test_upsert_of_repeated_and_superseded_rows(spark, sf_dir, scratch_dir):
    records = spark.read.parquet(f"{sf_dir}/records.parquet").select("record_id", "date_modified", "record_status")
    for third in range(3):
        upsert_latest(spark, records.where(F.xxhash64("record_id", "date_modified") % 3 != third), f"{scratch_dir}/t")
    got = read_current(spark, f"{scratch_dir}/t")
    expected = current(spark, sf_dir, ["record_id", "date_modified", "record_status"])
    assert got.count() == expected.count() == got.select("record_id").distinct().count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
