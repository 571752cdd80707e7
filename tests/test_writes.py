"""Write-request validation, payloads and delivery, checked against a plain-Python reading."""

import json
import os
import re

import pandas as pd
import pytest

import payload_oracle as oracle
from trialframe.plans import writes

CHECK_RANK = {"known_form": 0, "known_variables": 1, "required": 2, "types": 3}


def fits(declared, value, kind):
    t = declared.lower()
    if t in ("int", "integer", "number"):
        return (kind == "number" and re.fullmatch(r"-?[0-9]+", value) is not None) or kind == "boolean"
    if t in ("float", "decimal"):
        return kind in ("number", "boolean")
    if t in ("bool", "boolean"):
        return kind == "boolean"
    if t in ("text", "string"):
        return kind == "string"
    return None


def python_violations(data_dir):
    subs = pd.read_parquet(f"{data_dir}/submissions.parquet")
    forms = pd.read_parquet(f"{data_dir}/forms.parquet")
    variables = pd.read_parquet(f"{data_dir}/variables.parquet").sort_values("variable_id")
    keys = forms.groupby(["study_key", "form_id"]).form_key.min().to_dict()
    catalog = {}
    for v in variables.itertuples():
        catalog[(v.study_key, v.form_key, v.variable_name)] = v.variable_type
    catalog_forms = {(s, f) for s, f, _ in catalog}
    out, resolved = [], {}
    for s in subs.itertuples():
        key = s.form_key if isinstance(s.form_key, str) and s.form_key != "" else keys.get((s.study_key, s.form_id))
        resolved[s.submission_id] = key
        if key is None:
            continue
        base = (s.study_key, s.batch_id, s.row_index)
        if (s.study_key, key) not in catalog_forms:
            out.append(base + ("known_form", None, None, "unknown_form"))
            continue
        for name, pos, value, kind in oracle.entries(s.data) or []:
            declared = catalog.get((s.study_key, key, name))
            if declared is None:
                out.append(base + ("known_variables", pos, name, "unknown_variable"))
            elif kind != "null":
                ok = fits(declared, value, kind)
                if ok is None:
                    out.append(base + ("types", pos, name, "unknown_type"))
                elif not ok:
                    out.append(base + ("types", pos, name, "type_mismatch"))
    return subs, resolved, out


def test_checks_match_python(spark, odd_dir):
    _, _, expected = python_violations(odd_dir)
    got = []
    for job in (writes.check_known_form, writes.check_known_variables, writes.check_required, writes.check_types):
        got += [tuple(r) for r in job(spark, odd_dir).collect()]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_validate_batch_and_outcomes_match_python(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    subs, resolved, violations = python_violations(data_dir)
    first_row, bad_batches, first_batch = {}, set(), {}
    for v in violations:
        study, batch, row, check, pos, name, code = v
        rank = (CHECK_RANK[check], -1 if pos is None else pos)
        if (batch, row) not in first_row or rank < first_row[(batch, row)][0]:
            first_row[(batch, row)] = (rank, code)
        bad_batches.add(batch)
        batch_rank = (row, CHECK_RANK[check], -1 if pos is None else pos)
        if batch not in first_batch or batch_rank < first_batch[batch][0]:
            first_batch[batch] = (batch_rank, code, name)
    expected = {
        s.submission_id: (
            s.study_key, s.batch_id, s.row_index,
            first_row.get((s.batch_id, s.row_index), (None, None))[1],
            "unresolved_form" if resolved[s.submission_id] is None else None,
            s.batch_id in bad_batches,
        )
        for s in subs.itertuples()
    }
    got = {r.submission_id: tuple(r)[1:] for r in writes.validate_batch(spark, data_dir).collect()}
    assert got == expected

    outcomes = {r.batch_id: r for r in writes.record_update_submission(spark, data_dir).collect()}
    sizes = subs.groupby("batch_id").size().to_dict()
    assert set(outcomes) == set(sizes)
    for batch, n in sizes.items():
        o = outcomes[batch]
        assert o.n_rows == n
        if batch in first_batch:
            (row, _, _), code, name = first_batch[batch]
            assert (o.accepted, o.first_error_row, o.first_error_check, o.first_error_variable) == (False, row, code, name)
        else:
            assert (o.accepted, o.first_error_row, o.first_error_check) == (True, None, None)


def python_payload(s):
    parts = []
    if isinstance(s.form_key, str) and s.form_key != "":
        parts.append(("formKey", s.form_key))
    elif not pd.isna(s.form_id):
        parts.append(("formId", int(s.form_id)))
    body = s.data if oracle.parse(s.data)[0] == "object" else "{}"
    text = []
    for name, value in parts:
        text.append(json.dumps(name) + ":" + json.dumps(value, ensure_ascii=False))
    text.append('"data":' + body)
    for group in (("subjectKey", s.subject_key), ("subjectId", s.subject_id), ("subjectOid", s.subject_oid)), \
            (("siteName", s.site_name), ("siteId", s.site_id)), (("intervalName", s.interval_name), ("intervalId", s.interval_id)):
        for name, value in group:
            if value is not None and not (isinstance(value, float) and pd.isna(value)):
                value = int(value) if isinstance(value, float) else value
                text.append(json.dumps(name) + ":" + json.dumps(value, ensure_ascii=False))
                break
    return "{" + ",".join(text) + "}"


def test_build_submissions_matches_python(spark, odd_dir):
    subs = pd.read_parquet(f"{odd_dir}/submissions.parquet")
    expected = {s.submission_id: python_payload(s) for s in subs.itertuples()}
    got = {r.submission_id: r.payload for r in writes.build_submissions(spark, odd_dir).collect()}
    assert got == expected


def test_submit_records_queues_clean_batches_once(spark, sf_dir):
    checked = writes.validate_batch(spark, sf_dir).toPandas()
    clean = set(checked.groupby("batch_id").batch_rejected.any().loc[lambda s: ~s].index)
    out = writes.submit_records(spark, sf_dir).toPandas()
    assert set(out.batch_id) == clean
    payloads = {r.submission_id: r.payload for r in writes.build_submissions(spark, sf_dir).collect()}
    subs = pd.read_parquet(f"{sf_dir}/submissions.parquet")
    for row in out.itertuples():
        rows = subs[subs.batch_id == row.batch_id].sort_values("row_index")
        assert row.n_records == len(rows)
        assert json.loads(row.body) == [json.loads(payloads[i]) for i in rows.submission_id]
        emails = [e for e in rows.email_notify if e is not None]
        assert row.email_notify == (emails[0] if emails else None)


def test_delivery_skips_batches_with_receipts(spark, scratch_dir):
    from trialframe.operators.submissions import deliver

    outbox = spark.createDataFrame(
        [("S", "b1", 1, "[{}]", None), ("S", "b2", 2, "[{},{}]", None)],
        "study_key string, batch_id string, n_records long, body string, email_notify string",
    )
    outbox.write.parquet(f"{scratch_dir}/outbox")
    sent = writes.file_sender(f"{scratch_dir}/sent")
    first = deliver(spark, f"{scratch_dir}/outbox", f"{scratch_dir}/receipts", sent)
    second = deliver(spark, f"{scratch_dir}/outbox", f"{scratch_dir}/receipts", sent)
    assert sorted(r.batch_id for r in first.collect()) == ["b1", "b2"]
    assert second.count() == 2


def test_bounded_outbox_parts_cover_the_batch_and_deliver_once(spark, sf_dir, scratch_dir):
    from trialframe.operators.submissions import deliver, outbox

    subs = spark.read.parquet(f"{sf_dir}/submissions.parquet")
    batches = subs.select("batch_id").distinct()
    whole = {r.batch_id: r for r in outbox(subs, batches).collect()}
    parts = outbox(subs, batches, max_rows=3).collect()
    assert max(r.n_records for r in parts) <= 3
    joined = {}
    for r in sorted(parts, key=lambda r: (r.batch_id, r.part)):
        joined.setdefault(r.batch_id, []).extend(json.loads(r.body))
    assert set(joined) == set(whole)
    for batch_id, rows in joined.items():
        assert rows == json.loads(whole[batch_id].body)
        assert sum(r.n_records for r in parts if r.batch_id == batch_id) == whole[batch_id].n_records

    spark.createDataFrame(parts).write.parquet(f"{scratch_dir}/outbox")
    sent = writes.file_sender(f"{scratch_dir}/sent")
    first = deliver(spark, f"{scratch_dir}/outbox", f"{scratch_dir}/receipts", sent)
    assert first.count() == len(parts)
    again = deliver(spark, f"{scratch_dir}/outbox", f"{scratch_dir}/receipts", sent)
    assert again.count() == len(parts)
    assert len(os.listdir(f"{scratch_dir}/sent")) == len(parts)
