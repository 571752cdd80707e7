"""Plan shape: which operators shuffle or run Python, and independence from partitioning."""

from trialframe.operators.annotations import open_queries
from trialframe.plans import entities, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_is_one_partial_aggregation(spark, sf_dir):
    plan = executed(entities.subject_bundle(spark, sf_dir))
    assert "partial_max_by" in plan and "partial_sum" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf_dir):
    df = reports.preview_records(spark, sf_dir)
    plan = executed(df)
    assert "record_data" not in plan
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in entities.subject_bundle(spark, odd_dir).collect()))
            results.append(sorted(tuple(r) for r in reports.open_queries(spark, odd_dir).collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
