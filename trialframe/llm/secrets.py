"""Secrets in versioned texts, scanned once per content and rule version.

Every text is addressed by its content (SHA-256). A ledger table in a folder of the caller's holds one row
per content and rule version with the spans found. Each run scans only pairs that the ledger lacks, appends
them, and joins the findings back to all places that have the content, however many copies there are.

Everything runs as Spark expressions. Spans are ``start:end`` in code points, end exclusive. Null texts
count as empty. Repeated rows each get their findings, rows without an id too. An empty table gives an empty
result and an unchanged ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import id_and_text
from trialframe.session import run_dir, table_path


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. A match counts if ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
LEDGER = "blob binary, rule string, spans array<struct<start:int,end:int>>"
_SPANS = "array<struct<start:int,end:int>>"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches, found from left to right without overlaps.

    The texts between the matches give the places: a match starts where all before it ends.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    sizes = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(matches, F.length).alias("match"), F.transform(measured, F.length).alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["match"], F.lit(0))
        found = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["size"] >= rule.least, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, add, lambda state: state["spans"])).otherwise(F.array().cast(_SPANS))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger, empty if the folder doesn't exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_contents(texts: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents in ``texts`` (``blob``, ``text``) that the ledger lacks, and append them to it."""
    spark, keys = texts.sparkSession, [rule.key for rule in rules]
    seen = read_ledger(spark, ledger_dir).filter(F.col("rule").isin(keys)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    new = texts.dropDuplicates(["blob"]).join(seen, "blob", "left").filter(F.coalesce(F.size("seen"), F.lit(0)) < len(rules))
    seen_rules = F.coalesce("seen", F.array().cast("array<string>"))
    found = F.array(*(F.when(~F.array_contains(seen_rules, rule.key), F.struct(
        F.lit(rule.key).alias("rule"), rule_spans(F.col("text"), rule).alias("spans"))) for rule in rules))
    new.select("blob", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("found")).select("blob", "found.*").write.mode(
        "append").parquet(ledger_dir)


def find_secrets(versions: DataFrame, ledger_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version of a text: its id and, by kind in the order of the rules, the spans of secrets."""
    texts = id_and_text(versions, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    scan_new_contents(texts.select("blob", "text"), ledger_dir, rules)
    places = {rule.key: place for place, rule in enumerate(rules)}
    place = F.create_map(*(F.lit(x) for pair in places.items() for x in pair))[F.col("rule")]
    # Only contents with secrets are joined back; runs that overlap may have entered a pair twice.
    known = read_ledger(versions.sparkSession, ledger_dir).filter(F.col("rule").isin(list(places)) & (F.size("spans") > 0))
    known = known.dropDuplicates(["blob", "rule"]).withColumn("place", place)
    spans = known.select("blob", F.explode("spans").alias("span"), "place").groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("span.start", "place", "span.end"))).alias("spans"))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    named = F.transform("spans", lambda s: F.struct(kinds[s["place"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return texts.select("id", "blob").join(spans, "blob", "left").select(
        F.col("id").alias(id_col), F.coalesce(named, none).alias("secrets"))


def secret_report(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Every document with the number of secrets by kind and where they are.

    Name a ``ledger_dir`` that is kept between runs to scan only new contents.
    """
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")), ledger_dir or run_dir(spark, "secret_ledger"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
