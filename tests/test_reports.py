"""Report operators on small made-up tables with boundary cases, checked against hand counts."""

import datetime as dt

from trialframe.operators.annotations import open_query_aging
from trialframe.operators.summaries import visit_window_compliance

T = dt.datetime


def test_visit_window_boundaries_repeats_and_overdue(spark):
    # Made-up visits: the window edges count as inside, a repeated visit id keeps its latest row,
    # a null deleted flag counts as not deleted, and a deleted visit is left out.
    start, end = T(2026, 1, 10), T(2026, 1, 20)
    rows = [
        (1, "S", "W1", start, end, end, start, False, T(2026, 2, 1)),
        (2, "S", "W1", start, end, end, end, None, T(2026, 2, 1)),
        (3, "S", "W1", start, end, end, T(2026, 1, 9, 23), False, T(2026, 2, 1)),
        (4, "S", "W1", start, end, end, T(2026, 1, 23, 1), False, T(2026, 2, 1)),
        (5, "S", "W1", None, None, end, T(2026, 1, 15), False, T(2026, 2, 1)),
        (6, "S", "W1", start, end, T(2026, 1, 31), None, False, T(2026, 2, 1)),
        (7, "S", "W1", start, end, T(2026, 2, 2), None, False, T(2026, 2, 1)),
        (8, "S", "W1", start, end, end, start, True, T(2026, 2, 1)),
        (9, "S", "W1", start, end, end, None, False, T(2026, 1, 1)),
        (9, "S", "W1", start, end, end, T(2026, 1, 12), False, T(2026, 1, 5)),
    ]
    visits = spark.createDataFrame(
        rows,
        "visit_id long, study_key string, interval_name string, start_date timestamp_ntz, "
        "end_date timestamp_ntz, due_date timestamp_ntz, visit_date timestamp_ntz, deleted boolean, "
        "date_modified timestamp_ntz",
    )
    got = visit_window_compliance(visits, "2026-02-01 00:00:00").collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert (r["n_visits"], r["n_done"], r["n_in_window"]) == (8, 6, 3)
    assert (r["n_early"], r["n_late"], r["n_no_window"], r["n_overdue"]) == (1, 1, 1, 1)
    assert r["max_days_late"] == 3


def test_open_query_aging_buckets_and_unlisted_subjects(spark):
    # Made-up query threads: a tie on the top sequence is decided by the first comment in the
    # list, a null closed flag counts as open, a query without comments is not open, and a query
    # whose subject is not listed falls under a NULL site.
    def c(seq, closed):
        return (seq, "Open", "u", "", closed, T(2026, 1, 1))

    comments = "array<struct<sequence:bigint,annotation_status:string,user:string,comment:string," \
               "closed:boolean,date:timestamp_ntz>>"
    rows = [
        ("S", 1, T(2026, 3, 1), [c(1, True), c(2, False)]),
        ("S", 1, T(2026, 2, 20), [c(2, False), c(2, True)]),
        ("S", 1, T(2026, 1, 1), [c(1, None)]),
        ("S", 1, T(2025, 1, 1), [c(2, True), c(1, False)]),
        ("S", 1, T(2025, 1, 1), []),
        ("S", 2, T(2026, 2, 27), [c(1, False)]),
        ("S", 99, T(2025, 10, 1), [c(1, False)]),
    ]
    queries = spark.createDataFrame(
        rows, f"study_key string, subject_id long, date_created timestamp_ntz, query_comments {comments}"
    )
    subjects = spark.createDataFrame(
        [("S", 1, 10), ("S", 1, 10), ("S", 2, 20)], "study_key string, subject_id long, site_id long"
    )
    got = {r.site_id: r.asDict() for r in open_query_aging(queries, subjects, "2026-03-05 12:00:00").collect()}
    assert set(got) == {10, 20, None}
    a = got[10]
    assert (a["open_count"], a["open_0_7_days"], a["open_8_30_days"], a["open_31_90_days"],
            a["open_over_90_days"]) == (3, 1, 1, 1, 0)
    assert a["oldest_open_created"] == T(2026, 1, 1) and a["max_age_days"] == 63
    assert (got[20]["open_count"], got[20]["open_0_7_days"]) == (1, 1)
    assert (got[None]["open_count"], got[None]["open_over_90_days"]) == (1, 1)
