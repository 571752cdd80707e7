"""Oversight operators on small tables made up for the tests, worked out by hand."""

import datetime as dt
import os

import duckdb

from trialframe.operators import oversight
from trialframe.plans import oversight as jobs
from trialframe.sources.dictionary import dictionary_rows, dictionary_versions


def day(n):
    return dt.datetime(2026, 1, n)


def test_value_changes(spark):
    rows = [(1, day(1), '{"a":1,"b":null,"A":"x"}'), (1, day(1), '{"a":1,"b":null,"A":"x"}'),
            (1, day(3), "not json"), (1, day(2), '{"a":1.0,"b":"","A":"x","c":null}'), (2, day(1), '{"a":1}'), (3, day(1), None),
            (3, day(2), '{"a":1,"a":2}')]
    records = spark.createDataFrame(
        [(i, d, "S", "K", "F", t) for i, d, t in rows],
        "record_id long, date_modified timestamp_ntz, study_key string, subject_key string, form_key string, record_data string")
    got = {(r.record_id, r.date_modified.day, r.variable_name, r.change, r.old_value, r.new_value)
           for r in oversight.value_changes(records).collect()}
    assert got == {
        (1, 2, "a", "changed", "1", "1.0"), (1, 2, "b", "changed", None, ""), (1, 2, "c", "added", None, None),
        (1, 3, "a", "removed", "1.0", None), (1, 3, "b", "removed", "", None), (1, 3, "A", "removed", "x", None),
        (1, 3, "c", "removed", None, None), (3, 2, "a", "added", None, "2")}


def test_change_from_baseline(spark):
    records = spark.createDataFrame(
        [(1, 11, False, '{"w":" 2e1 ","n":true,"t":"5"}'), (2, 10, False, '{"w":15.5}'), (3, 10, False, '{"w":"1,5"}'),
         (4, 12, False, '{"w":9}'), (5, 10, True, '{"w":9}'), (6, 11, False, '{"w":"NaN","W":3}')],
        "record_id long, visit_id long, deleted boolean, record_data string",
    ).selectExpr("*", "'S' AS study_key", "7L AS subject_id", "3L AS form_id")
    visits = spark.createDataFrame([(10, False, day(1)), (11, False, day(2)), (12, False, None), (13, True, day(1))],
                                   "visit_id long, deleted boolean, visit_date timestamp_ntz")
    catalog = spark.createDataFrame([(3, "w", "INTEGER"), (3, "n", "number"), (3, "t", "text")],
                                    "form_id long, variable_name string, variable_type string")
    got = oversight.change_from_baseline(records, visits, catalog).collect()
    assert {(r.record_id, r.variable_name, r.value, r.baseline, r.change) for r in got} == {
        (2, "w", 15.5, 15.5, 0.0), (1, "w", 20.0, 15.5, 4.5)}


def test_coding_status(spark):
    records = spark.createDataFrame(
        [(1, False, '{"t":"ache","u":"x"}'), (2, False, '{"t":"Ache"}'), (3, False, '{"t":"pain"}'), (4, False, '{"t":""}'),
         (5, True, '{"t":"pain"}'), (6, False, '{"t":null}'), (7, False, '{"t":"rash"}')],
        "record_id long, deleted boolean, record_data string",
    ).selectExpr("*", "'S' AS study_key", "'K' AS subject_key", "3L AS form_id")
    codings = spark.createDataFrame(
        [(1, 1, 1, "ache", "old"), (2, 1, 2, "ache", "new"), (3, 2, 1, "ache", "c"), (4, 7, 1, "rash", "")],
        "coding_id long, record_id long, revision long, value string, code string",
    ).selectExpr("*", "3L AS form_id", "'t' AS variable", "'D' AS dictionary_name", "'1' AS dictionary_version")
    got = {r.record_id: (r.term, r.code, r.status) for r in oversight.coding_status(records, codings).collect()}
    assert got == {1: ("ache", "new", "coded"), 2: ("Ache", "c", "outdated"), 3: ("pain", None, "uncoded"), 7: ("rash", "", "uncoded")}


def test_dictionary_files_and_drift(spark):
    text = '﻿Form Key,Question Name\r\nF,"a, ""b""\nc"\r\nF\r\n'
    files = spark.createDataFrame(
        [("S", 1, f"{n}.csv", text) for n in ("QUESTIONS", "FORMS", "CHOICES", "BUSINESS_LOGIC")] + [("S", 2, "FORMS.csv", None)],
        "study_key string, version long, file_name string, content string")
    rows = dictionary_rows(files).where("table_name = 'QUESTIONS'").orderBy("row_index").collect()
    assert [r.fields for r in rows] == [{"Form Key": "F", "Question Name": 'a, "b"\nc'}, {"Form Key": "F", "Question Name": ""}]
    lacking = {r.version: sorted(r.missing_files) for r in dictionary_versions(files).collect()}
    assert lacking == {1: [], 2: ["BUSINESS_LOGIC.csv", "CHOICES.csv", "QUESTIONS.csv"]}

    questions = spark.createDataFrame(
        [("S", "F", n, t, n) for n, t in (("same", "TEXT"), ("type", "date"), ("gone", "text"))] + [("S", "F", "both", "int", "?")],
        "study_key string, form_key string, variable_name string, dictionary_type string, dictionary_label string")
    catalog = spark.createDataFrame(
        [(s, "F", n, "text", n) for s, n in (("S", "same"), ("S", "type"), ("S", "both"), ("S", "Same"), ("other", "same"))],
        "study_key string, form_key string, variable_name string, variable_type string, label string")
    got = {r.variable_name: r.difference for r in oversight.dictionary_drift(questions, catalog).collect()}
    assert got == {"type": "type", "gone": "not_in_catalog", "both": "type_and_label", "Same": "not_in_dictionary"}


def test_reconciliation_counts_every_request(spark, sf_dir):
    got = jobs.submission_reconciliation(spark, sf_dir).collect()
    path = os.path.join(sf_dir, "submissions.parquet")
    assert sum(r.n_requests for r in got) == duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
    assert len({(r.study_key, r.batch_id) for r in got}) == len(got)
    assert {r.outcome for r in got} <= {"rejected", "not_observed", "timed_out", "running", "completed", "failed", "cancelled"}
    assert all(r.outcome != "rejected" for r in got if not r.n_requests)


def test_dictionaries_without_questions_are_compared(spark, scratch_dir):
    header = "Form Key,Question Name,Question Label,Question Type,Choice List\n"
    names = ("QUESTIONS", "FORMS", "CHOICES", "BUSINESS_LOGIC")
    files = [("S", 1, f"{n}.csv", header) for n in names] + [("T", 1, f"{n}.csv", header) for n in names[:3]] + [("S", 2, "FORMS.csv", header)]
    spark.createDataFrame(files, "study_key string, version long, file_name string, content string").write.parquet(f"{scratch_dir}/dictionary_files.parquet")
    spark.createDataFrame([(1, s, 5, "F", "age", "text", "Age") for s in "ST"],
                          "variable_id long, study_key string, form_id long, form_key string, variable_name string, variable_type string, label string"
                          ).selectExpr("*", "false AS deleted", "false AS disabled", "1L AS revision").write.parquet(f"{scratch_dir}/variables.parquet")
    got = jobs.dictionary_drift(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert [(r.study_key, r.variable_name, r.difference) for r in got] == [("S", "age", "not_in_dictionary")]
    incomplete = spark.read.parquet(f"{scratch_dir}/out/incomplete").collect()
    assert sorted((r.study_key, r.version, len(r.missing_files)) for r in incomplete) == [("S", 2, 3), ("T", 1, 1)]


def test_lock_readiness(spark):
    subjects = spark.createDataFrame(
        [(1, "a", False), (1, "a", False), (2, "b", False), (3, "c", True), (4, "b", False)], "subject_id long, subject_key string, deleted boolean"
    ).selectExpr("*", "'S' AS study_key", "9L AS site_id")
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "subject_id long")
    terms = spark.createDataFrame([(1, "coded"), (2, "uncoded"), (2, "outdated"), (3, "uncoded")], "subject_id long, status string")
    records = spark.createDataFrame(
        [(2, False, "RECORD incomplete"), (1, True, "Record Incomplete"), (1, False, "Record Complete"), (1, False, None)],
        "subject_id long, deleted boolean, record_status string")
    got = oversight.lock_readiness(subjects, ids(2, 3, 99), ids(4, 4, 4), terms, records).collect()
    assert {(r.subject_id, r.n_missing_forms, r.n_open_queries, r.n_terms_to_code, r.n_incomplete_records, r.ready) for r in got} == {
        (1, 0, 0, 0, 0, True), (2, 1, 0, 2, 1, False), (4, 0, 3, 0, 0, False)}
    assert len(got) == 3


def test_lock_readiness_counts_what_the_lists_hold(spark, sf_dir):
    live = {r.subject_id for r in spark.read.parquet(f"{sf_dir}/subjects.parquet").where("NOT deleted").collect()}
    got = jobs.lock_readiness(spark, sf_dir).collect()
    assert len(got) == len(live) and {r.subject_id for r in got} == live
    subject_of = {r.visit_id: r.subject_id for r in spark.read.parquet(f"{sf_dir}/visits.parquet").collect()}
    missing = [r for r in jobs.missing_visit_forms(spark, sf_dir).collect() if subject_of[r.visit_id] in live]
    assert sum(r.n_missing_forms for r in got) == len(missing) > 0
    assert sum(r.n_terms_to_code for r in got) > 0 and sum(r.n_open_queries for r in got) > 0


def test_choice_violations(spark, scratch_dir):
    tables = {
        "QUESTIONS": "Form Key,Question Name,Choice List\nF,q,old\nF,q,yn\nF,free,\nF,void,none\nG,q,yn\n",
        "CHOICES": "Choice List,Choice Value\nyn,1\nyn,No\nold,x\nyn,\n",
        "FORMS": "Form Key\nF\n", "BUSINESS_LOGIC": "Rule\n",
    }
    files = [("S", 1, f"{name}.csv", text) for name, text in tables.items()]
    spark.createDataFrame(files, "study_key string, version long, file_name string, content string").write.parquet(f"{scratch_dir}/dictionary_files.parquet")
    records = [
        (1, 1, "F", False, '{"q":"x","free":"x"}'), (1, 2, "F", False, '{"q":1,"free":"x","void":null}'), (2, 1, "F", False, '{"q":"1","void":"a"}'),
        (3, 1, "F", False, '{"q":1.0}'), (4, 1, "F", False, '{"q":" 1 "}'), (5, 1, "F", False, '{"q":true}'), (6, 1, "F", True, '{"q":"x"}'),
        (7, 1, "F", False, '{"q":""}'), (8, 1, "G", False, '{"q":"no","Q":"x"}'), (9, 1, "H", False, '{"q":"x"}'), (10, 1, "F", False, "not json"),
    ]
    spark.createDataFrame(records, "record_id long, date_modified int, form_key string, deleted boolean, record_data string").selectExpr(
        "*", "'S' AS study_key", "'K' AS subject_key").write.parquet(f"{scratch_dir}/records.parquet")
    got = jobs.choice_violations(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert {(r.record_id, r.variable_name, r.choice_list, r.value) for r in got} == {
        (2, "void", "none", "a"), (3, "q", "yn", "1.0"), (4, "q", "yn", " 1 "), (5, "q", "yn", "true"), (8, "q", "yn", "no")}
    assert len(got) == 5
