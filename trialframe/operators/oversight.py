"""Study oversight: what changed, what is missing, what is still to be coded, and how measurements develop."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions.payload import entries_to_map, parsed_payload
from trialframe.functions.types import canonical_type
from trialframe.operators.current import latest_by

#: What the source sends for a missing date.
MISSING_DATE = "1969-04-20 16:20:00"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def latest_jobs(observations: DataFrame) -> DataFrame:
    """One row per batch: its latest status answer, with the source's values for missing ones.

    ``progress`` is the integer its text holds, else 0.
    """
    latest = latest_by(observations, ["study_key", "batch_id"], ["observed_at", "observation_id"], [
        "job_id", "state", "progress", "date_created", "date_started", "date_finished", "result_url"])
    progress = trimmed(F.col("progress"))
    missing = F.lit(MISSING_DATE).cast("timestamp_ntz")
    return latest.select(
        "study_key", "batch_id", "job_id", F.coalesce("state", F.lit("")).alias("state"),
        F.coalesce(F.when(progress.rlike("^[+-]?[0-9]+$"), progress.try_cast("bigint")), F.lit(0)).alias("progress"),
        "date_created", F.coalesce("date_started", missing).alias("date_started"),
        F.coalesce("date_finished", missing).alias("date_finished"), F.coalesce("result_url", F.lit("")).alias("result_url"))


def value_changes(records: DataFrame) -> DataFrame:
    """One row per later version of a record and payload value that was added, removed or changed.

    ``records`` holds all landed versions. Only a record's own versions meet in a window.
    """
    versions = records.select(
        "record_id", "date_modified", "study_key", "subject_key", "form_key", "record_data"
    ).dropDuplicates(["record_id", "date_modified"])
    parsed = versions.withColumn("_parsed", parsed_payload(F.col("record_data"))).withColumn(
        "_new", entries_to_map(F.col("_parsed.entries"))).drop("_parsed", "record_data")
    pairs = parsed.withColumn("_old", F.lag("_new").over(Window.partitionBy("record_id").orderBy("date_modified"))).where(
        F.col("_old").isNotNull())
    names = F.array_union(F.map_keys("_old"), F.map_keys("_new"))
    rows = pairs.withColumn("variable_name", F.explode(names))
    name = F.col("variable_name")
    before, after = F.map_contains_key("_old", name), F.map_contains_key("_new", name)
    old, new = F.col("_old")[name], F.col("_new")[name]
    return rows.where(~(before & after & old.eqNullSafe(new))).select(
        "record_id", "date_modified", "variable_name", "study_key", "subject_key", "form_key",
        F.when(~before, "added").when(~after, "removed").otherwise("changed").alias("change"),
        old.alias("old_value"), new.alias("new_value"))


def change_from_baseline(current: DataFrame, visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Numeric values of live records at done visits, each with its change from the subject's first value.

    A value is a JSON number or a text that is a decimal number. The first one is that of the earliest visit,
    then the smallest record id, per subject, form and variable.
    """
    done = visits.where(~F.col("deleted") & F.col("visit_date").isNotNull()).select("visit_id", "visit_date")
    numeric = catalog.where(canonical_type(F.col("variable_type")) == "number").select("form_id", "variable_name").distinct()
    entries = current.where(~F.col("deleted")).join(done, "visit_id").withColumn(
        "_parsed", parsed_payload(F.col("record_data"))).select(
        "record_id", "study_key", "subject_id", "form_id", "visit_date", F.explode("_parsed.entries").alias("_e"))
    text = F.when(F.col("_e.kind") == "number", F.col("_e.value")).when(F.col("_e.kind") == "string", trimmed(F.col("_e.value")))
    values = entries.select(
        "record_id", F.col("_e.key").alias("variable_name"), "study_key", "subject_id", "form_id", "visit_date",
        F.when(text.rlike(DECIMAL), text.try_cast("double")).alias("value"),
    ).where(F.col("value").isNotNull()).join(numeric, ["form_id", "variable_name"], "left_semi")
    series = Window.partitionBy("subject_id", "form_id", "variable_name").orderBy("visit_date", "record_id")
    return values.withColumn("baseline", F.first("value").over(series)).select(
        "record_id", "variable_name", "study_key", "subject_id", "form_id", "visit_date", "value", "baseline",
        (F.col("value") - F.col("baseline")).alias("change"))


def coding_status(current: DataFrame, codings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every reported term of a coded variable with its latest coding and whether that still holds.

    ``uncoded``: no coding or an empty code; ``outdated``: the term differs from the one that was coded.
    ``keep`` names further columns of the records to carry along.
    """
    variables = codings.groupBy("form_id").agg(F.collect_set("variable").alias("_coded"))
    latest = latest_by(codings, ["record_id", "variable"], ["revision", "coding_id"],
                       ["value", "code", "dictionary_name", "dictionary_version"])
    terms = current.where(~F.col("deleted")).join(variables, "form_id").withColumn(
        "_parsed", parsed_payload(F.col("record_data"))).select(
        "record_id", "study_key", "subject_key", *keep,
        F.explode(F.filter("_parsed.entries", lambda e: F.array_contains("_coded", e["key"]) & (e["value"] != ""))).alias("_e"),
    ).select("record_id", F.col("_e.key").alias("variable"), "study_key", "subject_key", *keep, F.col("_e.value").alias("term"))
    uncoded = F.coalesce(F.col("code"), F.lit("")) == ""
    return terms.join(latest, ["record_id", "variable"], "left").select(
        "record_id", "variable", "study_key", "subject_key", "term", "code", "dictionary_name", "dictionary_version",
        F.when(uncoded, "uncoded").when(~F.col("term").eqNullSafe(F.col("value")), "outdated").otherwise("coded").alias("status"), *keep)


def missing_visit_forms(visits: DataFrame, intervals: DataFrame, forms: DataFrame, current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Forms due at a completed visit, by its interval's list, that have no live record there.

    ``keep`` names further columns of the visits to carry along.
    """
    listed = intervals.select("interval_id", F.posexplode("forms").alias("_at", "_form")).groupBy(
        "interval_id", F.col("_form.form_id").alias("form_id")).agg(F.min_by("_form", "_at").alias("_form"))
    due = visits.where(~F.col("deleted") & F.col("visit_date").isNotNull()).join(listed, "interval_id")
    known = due.join(forms.select("study_key", "form_id"), ["study_key", "form_id"], "left_semi")
    entered = current.where(~F.col("deleted")).select("visit_id", "form_id")
    return known.join(entered, ["visit_id", "form_id"], "left_anti").select(
        "visit_id", "form_id", "study_key", "subject_key", "interval_name", "visit_date",
        F.col("_form.form_key").alias("form_key"), F.col("_form.form_name").alias("form_name"), *keep)


def lock_readiness(subjects: DataFrame, missing_forms: DataFrame, open_queries: DataFrame, terms: DataFrame, current: DataFrame) -> DataFrame:
    """Every live subject with what still keeps its data from being locked.

    All inputs name the subject by ``subject_id``. ``terms`` are reported terms with their coding status; those
    not validly coded count. Of the current records, live ones marked incomplete count. Only ids are shuffled, and
    they are counted within each task first.
    """
    obstacles = {
        "n_missing_forms": missing_forms,
        "n_open_queries": open_queries,
        "n_terms_to_code": terms.where(F.col("status").isin("uncoded", "outdated")),
        "n_incomplete_records": current.where(~F.col("deleted") & (F.lower("record_status") == "record incomplete")),
    }
    found = reduce(DataFrame.unionByName, [rows.select("subject_id", F.lit(name).alias("_what")) for name, rows in obstacles.items()])
    counts = found.groupBy("subject_id").agg(*[F.count_if(F.col("_what") == name).alias(name) for name in obstacles])
    live = subjects.where(~F.col("deleted")).select("subject_id", "study_key", "subject_key", "site_id").dropDuplicates(["subject_id"])
    numbers = live.join(counts, "subject_id", "left").na.fill(0, list(obstacles))
    return numbers.withColumn("ready", reduce(Column.__and__, [F.col(name) == 0 for name in obstacles]))


def choice_violations(current: DataFrame, questions: DataFrame, choices: DataFrame) -> DataFrame:
    """Values in live records that are not among the choices of their question.

    ``questions``: study_key, form_key, variable_name, choice_list, unique by the first three; those without a list
    aren't checked. ``choices``: study_key, choice_list, choice. Texts are compared exactly; null and empty values
    are never violations, and a list without choices allows nothing else. A form's lists meet its records as one map,
    so payloads are filtered where they are parsed.
    """
    lists = choices.groupBy("study_key", "choice_list").agg(F.collect_set("choice").alias("_choices"))
    checked = questions.where((F.col("choice_list") != "") & F.col("variable_name").isNotNull()).join(lists, ["study_key", "choice_list"], "left")
    allowed = F.struct("choice_list", F.coalesce("_choices", F.array().cast("array<string>")).alias("choices"))
    forms = checked.groupBy("study_key", "form_key").agg(
        F.map_from_entries(F.collect_list(F.struct("variable_name", allowed.alias("allowed")))).alias("_lists"))
    parsed = current.where(~F.col("deleted")).join(forms, ["study_key", "form_key"]).withColumn("_parsed", parsed_payload(F.col("record_data")))
    wrong = F.filter("_parsed.entries", lambda e: F.map_contains_key("_lists", e["key"]) & (e["value"] != "")
                     & ~F.array_contains(F.col("_lists")[e["key"]]["choices"], e["value"]))
    return parsed.withColumn("_e", F.explode(wrong)).select(
        "record_id", F.col("_e.key").alias("variable_name"), "study_key", "subject_key", "form_key",
        F.col("_lists")[F.col("_e.key")]["choice_list"].alias("choice_list"), F.col("_e.value").alias("value"))


def dictionary_drift(questions: DataFrame, catalog: DataFrame, studies: DataFrame | None = None) -> DataFrame:
    """Questions of each study's dictionary that the catalog lacks, has beyond it or defines differently.

    ``questions``: study_key, form_key, variable_name, dictionary_type, dictionary_label, unique by the first
    three. ``studies`` has a ``study_key`` per study to compare, whose dictionary may be without questions; by default
    those with questions are compared. Types are compared ignoring case.
    """
    studies = questions.select("study_key").distinct() if studies is None else studies
    live = catalog.join(studies, "study_key", "left_semi").select(
        "study_key", "form_key", "variable_name", F.col("variable_type").alias("catalog_type"),
        F.col("label").alias("catalog_label"), F.lit(True).alias("_live"))
    both = questions.withColumn("_listed", F.lit(True)).join(live, ["study_key", "form_key", "variable_name"], "full")
    retyped = ~F.lower("dictionary_type").eqNullSafe(F.lower("catalog_type"))
    relabelled = ~F.col("dictionary_label").eqNullSafe(F.col("catalog_label"))
    difference = (F.when(F.col("_live").isNull(), "not_in_catalog").when(F.col("_listed").isNull(), "not_in_dictionary")
                  .when(retyped & relabelled, "type_and_label").when(retyped, "type").when(relabelled, "label"))
    return both.withColumn("difference", difference).where(F.col("difference").isNotNull()).select(
        "study_key", "form_key", "variable_name", "difference", "dictionary_type", "catalog_type", "dictionary_label", "catalog_label")


def submission_reconciliation(requests: DataFrame, rejected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every batch that was submitted or asked about, with what became of it.

    ``rejected`` lists the batches that validation refuses, ``outcomes`` the decided job states.
    """
    keys = ["study_key", "batch_id"]
    sizes = requests.groupBy(*keys).agg(F.count("*").alias("n_requests"))
    refused = rejected.select(*keys).distinct().withColumn("_refused", F.lit(True))
    joined = sizes.join(refused, keys, "left").join(outcomes.select(*keys, "final_state", "decided_at"), keys, "full")
    outcome = F.when(F.col("_refused"), "rejected").when(F.col("final_state").isNull(), "not_observed").otherwise(F.lower("final_state"))
    return joined.select(*keys, F.coalesce("n_requests", F.lit(0)).alias("n_requests"), F.col("final_state").alias("job_state"),
                         "decided_at", outcome.alias("outcome"))
