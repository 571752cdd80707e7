"""Merging of repeated records, and payloads flattened into columns. All rows are made up for the tests."""

import pytest

from trialframe.operators import current

SCHEMA = "record_id long, study_key string, date_modified int, record_data string"


@pytest.mark.parametrize("bits", [current.MARK_WORD_BITS, 1])
def test_only_the_latest_version_stays(spark, monkeypatch, bits):
    # With two words of marks, many records that land once share a mark with a repeated one.
    monkeypatch.setattr(current, "MARK_WORD_BITS", bits)
    rows = [(i, "S", version, f"{i} {version}") for i in range(300) for version in range(1 + (i % 7 == 0) * 3)]
    rows += [(7, "S", 3, "7 3"), (400, "S", 1, None), (400, "S", 1, None), (None, "S", 1, "x"), (None, "S", 2, "y")]
    got = current.current_records(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want = {(i, "S", v, text) for i, _, v, text in rows if v == max(r[2] for r in rows if r[0] == i)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert current.current_records(spark.createDataFrame([], SCHEMA)).count() == 0
