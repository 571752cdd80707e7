"""A day that is run again after a stop, on small tables made up for the test."""

from pyspark.sql import functions as F

from trialframe.operators import loads
from trialframe.plans import daily
from trialframe.sinks.staging import RawStaging

DAY = daily.LOAD_DATE


def made_up_forms(spark, ids):
    return spark.createDataFrame([(i, f"F{i}") for i in ids], "form_id long, form_key string").selectExpr(
        "'S' AS study_key", "*", "form_key AS form_name", "'Subject' AS form_type", "1L AS revision", "false AS disabled",
        "CAST(NULL AS timestamp_ntz) AS date_created", "CAST(NULL AS timestamp_ntz) AS date_modified")


def test_a_form_left_without_records_counts_none(spark, scratch_dir):
    forms = made_up_forms(spark, [1, 2])

    def counts(deleted, control):
        records = spark.createDataFrame([(1, 1, deleted), (2, 1, deleted), (3, 2, False)],
                                        "record_id long, form_id long, deleted boolean").selectExpr(
            "*", "'S' AS study_key", "'{}' AS record_data")
        out = daily.run_extraction_day(spark, forms, records, daily.ControlTable(spark, f"{scratch_dir}/{control}"),
                                       f"{scratch_dir}/staging", f"{scratch_dir}/{control}_work")
        return {r.form_key: r.record_count for r in out.collect()}

    # The first run's control rows are lost with it, its staged records are not.
    assert counts(False, "stopped") == {"F1": 2, "F2": 1}
    assert counts(True, "again") == {"F1": 0, "F2": 1}
    staged = RawStaging(spark, f"{scratch_dir}/staging").read(DAY).collect()
    assert [(r.form_key, r.record_id, r.record_count) for r in staged] == [("F2", 3, 1)]


def test_a_batch_that_fails_leaves_the_others_alone(spark, scratch_dir):
    forms = made_up_forms(spark, range(1, 7))
    records = spark.range(60).select(F.col("id").alias("record_id"), (F.col("id") % 6 + 1).alias("form_id"), F.lit("S").alias("study_key"),
                                     F.lit(False).alias("deleted"), F.lit("{}").alias("record_data"))
    broken = records.withColumn("record_data", F.when(F.col("form_id") == 4, F.raise_error(F.lit("unreadable page"))).otherwise("{}"))
    control = daily.ControlTable(spark, f"{scratch_dir}/control")

    def run(source, name):
        out = daily.run_extraction_day(spark, forms, source, control, f"{scratch_dir}/staging", f"{scratch_dir}/{name}", batch_size=2)
        return {r.form_id: (r.extraction_status, r.record_count) for r in out.collect()}

    success = ("SUCCESS", 10)
    assert run(broken, "first") == {i: ("FAILED", None) if i in (3, 4) else success for i in range(1, 7)}
    latest = {r.form_id: r for r in loads.day_status(control.read(), DAY).collect()}
    assert {i for i, r in latest.items() if r.extraction_status == "FAILED"} == {3, 4}
    assert "unreadable page" in latest[3].error_message and latest[1].error_message is None
    assert {r.form_id for r in loads.pending_forms(control.read(), DAY).collect()} == {3, 4}
    assert RawStaging(spark, f"{scratch_dir}/staging").read(DAY).count() == 40
    assert run(records, "second") == dict.fromkeys(range(1, 7), success)
    # The later row decides, although both carry the same extraction time.
    assert {r.extraction_status for r in loads.day_status(control.read(), DAY).collect()} == {"SUCCESS"}
    assert RawStaging(spark, f"{scratch_dir}/staging").read(DAY).count() == 60


def test_a_second_call_with_the_same_state_extracts_nothing(spark, sf_dir, scratch_dir):
    first = sorted(map(str, daily.daily_form_extraction(spark, sf_dir, state=scratch_dir).drop("batch_no").collect()))
    published = spark.read.parquet(f"{scratch_dir}/staging/published").count()
    again = daily.daily_form_extraction(spark, sf_dir, state=scratch_dir)
    assert again.where("batch_no is not null").count() == 0
    assert sorted(map(str, again.drop("batch_no").collect())) == first
    assert spark.read.parquet(f"{scratch_dir}/staging/published").count() == published
