"""Validation of write requests against each study's variable catalog.

Checks return violation rows ``(study_key, batch_id, row_index, check, position, variable_name,
code)`` instead of raising, so a whole day of requests is validated in one plan. Checks, in the
order that decides a request's first error:

1. ``known_form``: the resolved form key has catalogued variables in the study.
2. ``known_variables``: every payload key is catalogued for the form (case-sensitive).
3. ``required``: every required variable's key is present (a key present with null passes).
4. ``types``: every catalogued non-null value has a JSON kind fitting the declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions.payload import is_json_integer, payload_entries
from trialframe.functions.types import BOOLEAN_TYPES, INTEGER_TYPES, NUMBER_TYPES, STRING_TYPES
from trialframe.session import shared_dir

CHECKS = ("known_form", "known_variables", "required", "types")

VIOLATION_COLUMNS = ("study_key", "batch_id", "row_index", "check", "position", "variable_name", "code")


def resolve_form_key(submissions: DataFrame, forms: DataFrame) -> DataFrame:
    """Add ``resolved_form_key`` (given key if non-empty, else the key of ``form_id``) and
    ``unresolved``."""
    keys = forms.groupBy("study_key", "form_id").agg(F.min("form_key").alias("_id_key"))
    joined = submissions.join(keys, ["study_key", "form_id"], "left")
    given = F.col("form_key")
    resolved = F.when(given.isNotNull() & (given != ""), given).otherwise(F.col("_id_key"))
    return joined.withColumn("resolved_form_key", resolved).withColumn(
        "unresolved", F.col("resolved_form_key").isNull()
    ).drop("_id_key")


def variable_catalog(variables: DataFrame) -> DataFrame:
    """One definition per ``(study_key, form_key, variable_name)``: the row with the largest id."""
    cols = ["form_id", "variable_id", "variable_type", "label", "disabled", "deleted"]
    extra = [c for c in ("required",) if c in variables.columns]
    latest = variables.groupBy("study_key", "form_key", "variable_name").agg(
        F.max_by(F.struct(*cols, *extra), "variable_id").alias("_d")
    )
    return latest.select(
        "study_key", "form_key", "variable_name", *[F.col("_d")[c].alias(c) for c in cols + extra]
    )


def _violations(df: DataFrame, check: Column | str, code: Column | str, position: Column | None, name: Column | None) -> DataFrame:
    return df.select(
        "study_key",
        "batch_id",
        "row_index",
        (F.lit(check) if isinstance(check, str) else check).alias("check"),
        (position if position is not None else F.lit(None)).cast("int").alias("position"),
        (name if name is not None else F.lit(None)).cast("string").alias("variable_name"),
        (F.lit(code) if isinstance(code, str) else code).alias("code"),
    )


def _with_form_known(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved requests with ``_form_known``: whether their form has catalogued variables.

    One left join serves both the ``known_form`` check and the requests that go on to the
    payload checks, so the requests are joined to the catalog's forms once.
    """
    forms = catalog.select("study_key", F.col("form_key").alias("resolved_form_key")).distinct()
    return (
        resolved.where(~F.col("unresolved"))
        .join(forms.withColumn("_form_known", F.lit(True)), ["study_key", "resolved_form_key"], "left")
        .withColumn("_form_known", F.coalesce(F.col("_form_known"), F.lit(False)))
    )


def _checked(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved requests whose form has catalogued variables."""
    return _with_form_known(resolved, catalog).where(F.col("_form_known")).drop("_form_known")


def _entries(df: DataFrame) -> DataFrame:
    return df.select(
        "study_key",
        "batch_id",
        "row_index",
        "resolved_form_key",
        F.explode(payload_entries(F.col("data"))).alias("e"),
    )


def _entry_findings(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every payload entry of ``checked`` requests with its finding, from one left join to the
    catalog on (study, form, name): ``known_variables``/``unknown_variable`` for an uncatalogued
    key, ``types``/``unknown_type`` or ``types``/``type_mismatch`` for a non-null value that does
    not fit its declared type, NULL code otherwise. The catalog has one row per key, so the join
    does not fan out."""
    defs = catalog.select(
        F.col("study_key").alias("_c_study"),
        F.col("form_key").alias("_c_form"),
        F.col("variable_name").alias("_c_name"),
        F.col("variable_type").alias("_c_type"),
    )
    joined = _entries(checked).join(
        defs,
        (F.col("study_key") == F.col("_c_study"))
        & (F.col("resolved_form_key") == F.col("_c_form"))
        & (F.col("e.key") == F.col("_c_name")),
        "left",
    )
    known = F.col("_c_name").isNotNull()
    fits = type_fits(F.col("_c_type"), F.col("e.value"), F.col("e.kind"))
    code = (
        F.when(~known, "unknown_variable")
        .when(F.col("e.kind") == "null", F.lit(None))
        .when(fits.isNull(), "unknown_type")
        .when(~fits, "type_mismatch")
    )
    return joined.select(
        "study_key",
        "batch_id",
        "row_index",
        F.when(known, "types").otherwise("known_variables").alias("_check"),
        code.alias("_code"),
        F.col("e.position").alias("_position"),
        F.col("e.key").alias("_key"),
    )


def _entry_violations(checked: DataFrame, catalog: DataFrame, checks) -> DataFrame:
    findings = _entry_findings(checked, catalog).where(
        F.col("_code").isNotNull() & F.col("_check").isin(*checks)
    )
    return _violations(findings, F.col("_check"), F.col("_code"), F.col("_position"), F.col("_key"))


def _required_violations(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    required = F.col("required") if "required" in catalog.columns else F.lit(False)
    needed = catalog.where(required).select(
        "study_key", F.col("form_key").alias("resolved_form_key"), "variable_name"
    )
    requests = checked.select(
        "study_key", "batch_id", "row_index", "resolved_form_key",
        F.transform(payload_entries(F.col("data")), lambda e: e["key"]).alias("_keys"),
    )
    missing = requests.join(needed, ["study_key", "resolved_form_key"]).where(
        ~F.array_contains(F.col("_keys"), F.col("variable_name"))
    )
    return _violations(missing, "required", "missing_required", None, F.col("variable_name"))


def check_known_form(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved requests whose form key has no catalogued variables in the study."""
    failing = _with_form_known(resolved, catalog).where(~F.col("_form_known"))
    return _violations(failing, "known_form", "unknown_form", None, None)


def check_known_variables(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Payload keys not catalogued for the request's form, at their distinct-key positions."""
    return _entry_violations(_checked(resolved, catalog), catalog, ["known_variables"])


def check_required(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Required catalog variables whose key is absent from the payload.

    A variable is required only when the catalog carries a true ``required`` marker; without that
    column no variable is required and the check yields no rows.
    """
    return _required_violations(_checked(resolved, catalog), catalog)


def type_fits(declared: Column, value: Column, kind: Column) -> Column:
    """Whether a non-null JSON value fits a declared type; NULL for type names without a rule."""
    t = F.lower(declared)
    boolean = kind == "boolean"
    return (
        F.when(t.isin(*INTEGER_TYPES), is_json_integer(value, kind) | boolean)
        .when(t.isin(*NUMBER_TYPES), (kind == "number") | boolean)
        .when(t.isin(*BOOLEAN_TYPES), boolean)
        .when(t.isin(*STRING_TYPES), kind == "string")
    )


def check_types(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogued non-null payload values whose JSON kind does not fit the declared type."""
    return _entry_violations(_checked(resolved, catalog), catalog, ["types"])


def all_violations(resolved: DataFrame, catalog: DataFrame, checks=CHECKS) -> DataFrame:
    """Violations of the named checks. The form test is one left join whose result feeds both the
    ``known_form`` rows and the payload checks; unknown keys and type errors come from one
    explode and one catalog join."""
    form = _with_form_known(resolved, catalog)
    checked = form.where(F.col("_form_known")).drop("_form_known")
    parts = []
    if "known_form" in checks:
        parts.append(_violations(form.where(~F.col("_form_known")), "known_form", "unknown_form", None, None))
    if "required" in checks:
        parts.append(_required_violations(checked, catalog))
    entry_checks = [c for c in ("known_variables", "types") if c in checks]
    if entry_checks:
        parts.append(_entry_violations(checked, catalog, entry_checks))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _check_rank(check: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(CHECKS))):
        rank = F.when(check == name, F.lit(i)).otherwise(rank)
    return rank


def first_violation_key(v: DataFrame) -> Column:
    """Ordering struct: check order, then position (a missing position first)."""
    return F.struct(
        _check_rank(F.col("check")).alias("rank"),
        F.coalesce(F.col("position"), F.lit(-1)).alias("pos"),
        F.col("code"),
        F.col("variable_name"),
    )


def validate_batch(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request: its first violation's code, an ``unresolved_form`` warning, and whether its
    batch is rejected (any request of the batch has a violation)."""
    v = all_violations(resolved, catalog)
    firsts = v.groupBy("batch_id", "row_index").agg(F.min(first_violation_key(v)).alias("_first"))
    # Both the per-request join and the per-batch flag read the first violations; a reliable
    # checkpoint in the shared folder computes them once (at most one row per failing request).
    shared_dir(firsts.sparkSession)
    firsts = firsts.checkpoint(eager=True)
    rows = resolved.join(firsts, ["batch_id", "row_index"], "left")
    batch_bad = firsts.groupBy("batch_id").agg(F.lit(True).alias("_bad"))
    rows = rows.join(batch_bad, "batch_id", "left")
    return rows.select(
        "submission_id",
        "study_key",
        "batch_id",
        "row_index",
        F.col("_first.code").alias("row_error"),
        F.when(F.col("unresolved"), "unresolved_form").alias("warning"),
        F.coalesce(F.col("_bad"), F.lit(False)).alias("batch_rejected"),
    )


def batch_outcomes(resolved: DataFrame, catalog: DataFrame, checks=("known_form", "known_variables", "types")) -> DataFrame:
    """Per batch: row count, accepted flag and the first violation by row, check order, position."""
    v = all_violations(resolved, catalog, checks)
    first = v.groupBy("batch_id").agg(
        F.min(F.struct(F.col("row_index"), first_violation_key(v).alias("k"))).alias("_f")
    )
    sizes = resolved.groupBy("study_key", "batch_id").agg(F.count("*").alias("n_rows"))
    out = sizes.join(first, "batch_id", "left")
    return out.select(
        "study_key",
        "batch_id",
        "n_rows",
        F.col("_f").isNull().alias("accepted"),
        F.col("_f.row_index").alias("first_error_row"),
        F.col("_f.k.code").alias("first_error_check"),
        F.col("_f.k.variable_name").alias("first_error_variable"),
    )


def check_registrations(requests: DataFrame, sites: DataFrame, subjects: DataFrame) -> DataFrame:
    """Errors of subject registration requests, one row per error, every error blocking its batch.

    Requests are rows with a site name. Site: ``missing_site`` when empty, else ``unknown_site``
    when the study has no site of exactly that name. Subject: ``missing_subject_key`` when null or
    empty, else ``unknown_subject`` when the study has no subject with that key.
    """
    reqs = requests.where(F.col("site_name").isNotNull())
    site_names = sites.select("study_key", "site_name").distinct().withColumn("_site", F.lit(True))
    subject_keys = subjects.select("study_key", "subject_key").distinct().withColumn("_subj", F.lit(True))
    joined = reqs.join(site_names, ["study_key", "site_name"], "left").join(
        subject_keys, ["study_key", "subject_key"], "left"
    )
    site_err = F.when(F.col("site_name") == "", "missing_site").when(F.col("_site").isNull(), "unknown_site")
    subject_err = F.when(
        F.col("subject_key").isNull() | (F.col("subject_key") == ""), "missing_subject_key"
    ).when(F.col("_subj").isNull(), "unknown_subject")
    errors = joined.select(
        "study_key", "batch_id", "row_index", F.explode(F.array_compact(F.array(site_err, subject_err))).alias("code")
    )
    return errors.select("study_key", "batch_id", "row_index", "code", F.lit(True).alias("batch_blocked"))
