"""Payload parsing and the jobs built on it, checked against a plain-Python reading."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import payload_oracle as oracle
from trialframe.functions.payload import integral_number, payload_entries, payload_map, payload_state
from trialframe.plans import extraction, entities

# Made-up payloads covering the odd shapes landed data can take.
ODD_PAYLOADS = [
    '{"a":1.0,"b":" x \\"q\\": 7, ","c":true,"d":null,"f":1e3,"g":150.0,"h":"caf\\u00e9","i":1.50,"a":2.50}',
    '{"a":1,"a":"2"}',
    '{"AGE":55,"age":3,"n":-0,"e":"","l":[1, 2]}',
    '{"e":{"z":[1,2]},"k":5}',
    "5",
    "null",
    "",
    "[1, 2]",
    "{bad",
    "  {\"s\" : \"  spaced  \"}  ",
]


def test_payload_entries_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_PAYLOADS)], "i int, t string")
    got = {
        r.i: (r.state, [tuple(e) for e in r.e])
        for r in df.select("i", payload_state(F.col("t")).alias("state"), payload_entries(F.col("t")).alias("e")).collect()
    }
    for i, text in enumerate(ODD_PAYLOADS):
        expected = oracle.entries(text)
        state, entries = got[i]
        assert state == oracle.parse(text)[0], text
        assert entries == (expected or []), text


def test_integral_numbers(spark):
    df = spark.createDataFrame([("150", "number"), ("150.0", "number"), ("150.5", "number"), ("1e3", "number"),
                                ("150", "string"), ("true", "boolean")], "v string, k string")
    got = [r[0] for r in df.select(integral_number(F.col("v"), F.col("k"))).collect()]
    assert got == [150, 150, None, 1000, None, None]


def current_pdf(data_dir):
    records = pd.read_parquet(f"{data_dir}/records.parquet")
    return records.sort_values(["record_id", "date_modified"]).groupby("record_id").tail(1)


def test_filter_record_data_matches_python(spark, odd_dir):
    expected = set()
    for r in current_pdf(odd_dir).itertuples():
        hit = [e for e in (oracle.entries(r.record_data) or []) if e[0] == "sysbp" and e[3] == "number"]
        if hit:
            value = float(hit[0][2])
            if value == int(value) and value > 140:
                expected.add((r.record_id, r.study_key, r.form_key, r.subject_key, int(value)))
    got = {tuple(r) for r in extraction.filter_record_data(spark, odd_dir).collect()}
    assert got == expected


def test_normalize_records_matches_python(spark, odd_dir):
    cur = current_pdf(odd_dir)
    expected = {
        r.record_id: oracle.payload_map(r.record_data)
        for r in cur.itertuples()
        if oracle.parse(r.record_data)[0] != "malformed"
    }
    got = {r.record_id: dict(r.payload) for r in entities.normalize_records(spark, odd_dir).collect()}
    assert got == expected


def test_rejected_records_are_the_malformed_payloads(spark, odd_dir):
    from trialframe.operators.current import current_records
    from trialframe.operators.normalize import normalize_records

    cur = current_pdf(odd_dir)
    expected = {
        (r.record_id, r.study_key, r.record_data)
        for r in cur.itertuples()
        if oracle.parse(r.record_data)[0] == "malformed"
    }
    records = current_records(spark.read.parquet(f"{odd_dir}/records.parquet"))
    typed, rejects = normalize_records(records)
    got = {(r.record_id, r.study_key, r.record_data) for r in rejects.collect()}
    assert got == expected
    assert {r.reason for r in rejects.collect()} <= {"malformed_json"}
    assert typed.count() + len(expected) == len(cur)


def test_select_record_scope_matches_python(spark, odd_dir):
    forms = pd.read_parquet(f"{odd_dir}/forms.parquet")
    forms = forms.sort_values(["form_id", "revision", "date_modified", "form_key"]).groupby("form_id").tail(1)
    ids = set(forms[(forms.study_key == "CRD-2204") & forms.form_key.isin(["VS", "EG"])].form_id)
    variables = pd.read_parquet(f"{odd_dir}/variables.parquet")
    catalog = {(v.form_id, v.variable_name) for v in variables.itertuples()
               if v.form_id in ids and v.variable_name in ("sysbp", "diabp", "pulse", "hr")}
    expected = set()
    for r in current_pdf(odd_dir).itertuples():
        if r.study_key != "CRD-2204" or r.form_id not in ids:
            continue
        values = oracle.payload_map(r.record_data)
        for form_id, name in catalog:
            if form_id == r.form_id:
                expected.add((r.record_id, r.form_id, name, values.get(name)))
    got = {tuple(r) for r in extraction.select_record_scope(spark, odd_dir).collect()}
    assert got == expected


def iso(ts):
    if ts is None or pd.isna(ts):
        return None
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (f".{ts.microsecond:06d}" if ts.microsecond else "")


def test_filter_payload_reads_requested_types(spark):
    from trialframe.operators.filters import filter_payload

    # Made-up payloads with loosely typed values.
    records = spark.createDataFrame(
        [(1, '{"sysbp":150,"arm":"A","fast":true}'), (2, '{"sysbp":"150","arm":"A","fast":true}'),
         (3, '{"sysbp":150.5,"arm":"B","fast":false}'), (4, '{"sysbp":160.0,"arm":"A","fast":"true"}'), (5, "[]")],
        "record_id long, record_data string",
    )
    hits = filter_payload(records, {"sysbp": (">", 140), "arm": ["A"]}, {"sysbp": "bigint", "arm": "string"})
    assert sorted(r.record_id for r in hits.collect()) == [1, 4]
    flags = filter_payload(records, {"fast": True}, {"fast": "boolean"})
    assert sorted(r.record_id for r in flags.collect()) == [1, 2]
    wide = filter_payload(records, {"sysbp": (">", 150.1)}, {"sysbp": "double"})
    assert sorted(r.record_id for r in wide.collect()) == [3, 4]


def test_strict_json_and_exact_values(spark):
    """Texts that a lenient or re-rendering reader gets wrong (made up for the test)."""
    expected = {
        '{"l":[{"x":1}],"k":5}': ("object", [("l", '[{"x":1}]'), ("k", "5")]),
        '{"a":{"x":1,"x":2.50},"b":5}': ("object", [("a", '{"x":2.50}'), ("b", "5")]),
        "{'a':1}": ("malformed", []),
        '{"a":1} garbage': ("malformed", []),
        '{"a":1}}': ("malformed", []),
        '{"a":NaN}': ("malformed", []),
        '{"a":"\\ud800"}': ("object", [("a", "?")]),
        "[1, 2]": ("other", []),
    }
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    for r in df.select("t", payload_state("t").alias("state"), payload_entries(df.t).alias("e")).collect():
        assert (r.state, [(e.key, e.value) for e in r.e]) == expected[r.t], r.t


def test_integral_numbers_keep_every_digit(spark):
    from pyspark.sql import functions as F

    texts = ["9007199254740993", "150.0", "1e3", "1.5", "1e30", "-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(integral_number(df.t, F.lit("number"))).collect()]
    assert got == [9007199254740993, 150, 1000, None, None, -7]


def test_keys_with_half_a_surrogate_pair_stay_apart(spark):
    # Made-up text with escapes that stand for no character.
    df = spark.createDataFrame([('{"\\ud800": 1, "\\ud801": 2}',)], "t string")
    assert df.select(payload_map(F.col("t"))).first()[0] == {"\\ud800": "1", "\\ud801": "2"}
