"""Writers round-trip, page and dictionary readers, and the loose-JSON coercion rules."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from trialframe.operators.entity_json import Entity, iso_to_utc, normalize_entity
from trialframe.operators.normalize import to_wire_format, with_iso_timestamps
from trialframe.sinks.files import column_parts, part_names, read_csv, write_csv, write_json_lines
from trialframe.sources.dictionary import dictionary_table, read_dictionary_csv, read_dictionary_zips
from trialframe.sources.pages import read_envelopes, unwrap_pages
from trialframe.sources.paged import paged_source


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    rows = [(1, " lead", 'say "hi", ok', "two\nlines"), (2, "", None, "trail ")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    write_csv(df, f"{scratch_dir}/csv")
    back = {r.id: r for r in read_csv(spark, f"{scratch_dir}/csv").collect()}
    assert (back["1"].a, back["1"].b, back["1"].c) == (" lead", 'say "hi", ok', "two\nlines")
    assert (back["2"].a, back["2"].b, back["2"].c) == (None, None, "trail ")


def test_json_lines_write_nulls(spark, scratch_dir):
    df = spark.createDataFrame([(1, None)], "id long, v string")
    write_json_lines(df, f"{scratch_dir}/json")
    text = "".join(open(os.path.join(f"{scratch_dir}/json", f)).read() for f in os.listdir(f"{scratch_dir}/json")
                   if f.endswith(".json"))
    assert json.loads(text) == {"id": 1, "v": None}


def test_column_parts():
    cols = [f"c{i}" for i in range(16)]
    parts = column_parts(["recordId"] + cols[1:], "recordId", 8)
    assert [len(p) for p in parts] == [8, 8, 2]
    assert all(p[0] == "recordId" for p in parts)
    assert part_names("vs_wide", 3) == ["vs_wide_part1", "vs_wide_part2", "vs_wide_part3"]
    assert len(column_parts([f"x{i}" for i in range(2000)], "x0")) == 1
    assert [len(p) for p in column_parts([f"x{i}" for i in range(2001)], "x0")] == [2000, 2]


def test_wire_format_round_trip(spark, sf_dir):
    visits = spark.read.parquet(f"{sf_dir}/visits.parquet")
    wired = to_wire_format(visits)
    assert wired.columns[:3] == ["visitId", "studyKey", "intervalId"]
    back = wired.select("visitId", F.to_timestamp_ntz(F.regexp_replace("dateModified", "Z$", "")).alias("t"))
    joined = back.join(visits.select(F.col("visit_id").alias("visitId"), "date_modified"), "visitId")
    assert joined.where(~F.col("t").eqNullSafe(F.col("date_modified"))).count() == 0
    assert wired.where(F.col("dateModified").rlike(r"\.000000Z$")).count() == 0


def test_iso_text_fraction_only_when_present(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 3, 4, 5, 6),), (dt.datetime(2025, 2, 3, 4, 5, 6, 120),), (None,)],
                               "t timestamp_ntz")
    got = [r.t for r in with_iso_timestamps(df).collect()]
    assert got == ["2025-02-03T04:05:06", "2025-02-03T04:05:06.000120", None]


def test_iso_parse_applies_offset(spark):
    df = spark.createDataFrame([("2024-01-02T03:04:05.1+02:00",), ("2024-01-02T03:04:05Z",), ("2024-01-02 03:04:05",),
                                ("2024",), ("bad",)], "t string")
    got = [r[0] for r in df.select(F.expr(iso_to_utc("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 2, 1, 4, 5, 100000), dt.datetime(2024, 1, 2, 3, 4, 5),
                   dt.datetime(2024, 1, 2, 3, 4, 5), None, None]


def test_entity_coercions(spark):
    # Made-up loose items in the shapes the source sends.
    items = [
        '{"flag":" Yes ","n":" 12 ","s":null,"ts":"","opt":""}',
        '{"flag":"t","n":1.9,"s":7,"ts":null}',
        '{"flag":2,"n":"1.9","s":true}',
        '{"flag":"2","n":"","tags":{"k":1}}',
        '{"flag":"on","n":true,"tags":null}',
        '{"flag":0,"n":null,"ts":"bad"}',
        '{"flag":null}',
        "5",
    ]
    fields = Entity("flag boolean, n bigint, s string, ts timestamp_ntz, opt timestamp_ntz, tags array<struct<k:bigint>>", optional=("opt",))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "i int, item string")
    typed, rejects = normalize_entity(df, fields, as_of="2026-01-01 00:00:00", keep=["i"])
    got = {r.i: r for r in typed.collect()}
    assert [got[i].flag for i in (0, 1, 2, 3, 4, 6)] == [True, True, True, False, False, False]
    assert [got[i].n for i in (0, 1, 2, 3, 4, 6)] == [12, 1, 0, 0, 1, 0]
    assert [got[i].s for i in (0, 1, 2)] == ["", "7", "True"]
    sentinel = dt.datetime(1969, 4, 20, 16, 20)
    assert (got[0].ts, got[1].ts, got[2].ts) == (sentinel, sentinel, dt.datetime(2026, 1, 1))
    assert got[0].opt is None
    assert ([t.k for t in got[3].tags], got[4].tags) == ([1], [])
    assert {r.i: r.reason for r in rejects.collect()} == {5: "bad_timestamp", 7: "not_an_object"}


def test_camel_case_names_are_accepted(spark):
    df = spark.createDataFrame([('{"visitId": 5, "study_key": "S"}',)], "item string")
    typed, _ = normalize_entity(df, Entity("visit_id bigint, study_key string"))
    assert tuple(typed.first()) == (5, "S")


def test_unwrap_pages_skips_null_and_absent_data(spark, scratch_dir):
    path = f"{scratch_dir}/pages.json"
    with open(path, "w") as out:
        out.write(json.dumps({"study_key": "S", "pagination": {"currentPage": 1, "size": 2}, "data": [{"a": 3}]}) + "\n")
        out.write(json.dumps({"study_key": "S", "pagination": {"currentPage": 0, "size": 2}, "data": [{"a": 1}, {"a": 2}]}) + "\n")
        out.write(json.dumps({"study_key": "S", "pagination": {"currentPage": 2, "size": 2}, "data": None}) + "\n")
        out.write(json.dumps({"study_key": "S", "pagination": {"currentPage": 3, "size": 2}}) + "\n")
    rows = unwrap_pages(read_envelopes(spark, path)).orderBy("_ord").collect()
    assert [(r.page, r.position, json.loads(r.item)["a"]) for r in rows] == [(0, 0, 1), (0, 1, 2), (1, 0, 3)]


def test_paged_source_reads_every_page(spark):
    pages = {("A", p): {"pagination": {"totalPages": 3}, "data": [{"id": p * 10 + i} for i in range(2)]} for p in range(3)}
    pages[("B", 0)] = {"data": [{"id": 99}]}

    def fetch(study, page, filters):
        return pages[(study, page)]

    spark.dataSource.register(paged_source(fetch, "test_pages"))
    rows = spark.read.format("test_pages").option("studies", "A,B").option("pagesPerPartition", "1").load().collect()
    assert sorted((r.study_key, json.loads(r.item)["id"]) for r in rows) == sorted(
        [("A", i) for i in (0, 1, 10, 11, 20, 21)] + [("B", 99)]
    )


def test_a_plain_where_reaches_the_paged_service(spark, scratch_dir):
    def fetch(study, page, filters):
        with open(f"{scratch_dir}/calls", "a") as out:
            out.write(json.dumps([study, filters]) + "\n")
        items = [{"id": i, "deleted": i % 2 == 0, "site": "x"} for i in range(6)] + [{"id": "7", "deleted": False}, 5]
        return {"data": items}  # a service that ignores the filter

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        spark.dataSource.register(paged_source(fetch, "filtered_pages", push_filters=True))
        pages = (spark.read.format("filtered_pages").option("studies", "A,B").option("filter", '{"site": "x"}')
                 .schema("study_key string, page bigint, position bigint, item string, id bigint, deleted boolean").load())
        rows = pages.where("study_key = 'B' AND id > 1 AND id < 5 AND deleted = false").collect()
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    assert [(r.study_key, r.id, json.loads(r.item)["id"]) for r in rows] == [("B", 3, 3)]
    with open(f"{scratch_dir}/calls") as out:
        calls = [json.loads(line) for line in out]
    assert calls and all(study == "B" for study, _ in calls)
    sent = calls[-1][1]
    assert sent["site"] == "x" and sent["deleted"] is False and sent["id"] in ([">", 1], ["<", 5])


TABLES = {
    "BUSINESS_LOGIC": "rule,text\nr1,\"a, b\"\n",
    "CHOICES": "variable,choice\nsex,1\nsex,\n",
    "FORMS": "form_key,form_name\nVS,\"Vital \"\"Signs\"\"\"\n",
    "QUESTIONS": "form_key,variable_name\nVS,sysbp\n",
}


def test_dictionary_csv_and_zip(spark, scratch_dir):
    folder = f"{scratch_dir}/dict"
    os.makedirs(folder)
    for name, text in TABLES.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as out:
            out.write(text)
    tables = read_dictionary_csv(spark, folder)
    assert tables["FORMS"].first().form_name == 'Vital "Signs"'
    assert sorted(r.choice for r in tables["CHOICES"].collect()) == ["", "1"]

    zips = f"{scratch_dir}/zips"
    os.makedirs(zips)
    for study in ("S1", "S2"):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as archive:
            for name, text in TABLES.items():
                archive.writestr(f"{name}.csv", text)
        with open(os.path.join(zips, f"{study}.zip"), "wb") as out:
            out.write(buf.getvalue())
    forms = dictionary_table(read_dictionary_zips(spark, zips), "FORMS").collect()
    assert len(forms) == 2 and {r.form_name for r in forms} == {'Vital "Signs"'}


def test_entity_options(spark):
    df = spark.createDataFrame([('{"ts": ""}',), ('{"ts": "bad"}',)], "item string")
    typed, rejects = normalize_entity(df, Entity("ts timestamp_ntz", optional=("ts",)))
    assert [r.ts for r in typed.collect()] == [None] and rejects.count() == 1
    strict, _ = normalize_entity(df, Entity("ts timestamp_ntz"), fail_on_reject=True)
    with pytest.raises(Exception):
        strict.collect()
