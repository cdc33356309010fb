"""Find secrets in every version of every file, and scan each content only once.

Content is addressed by its SHA-256.  A ledger table records which content was scanned
under which version of the rules and what was found.  A run scans only pairs of content
and rule version that the ledger lacks, appends them, and joins the findings back to all
paths that hold the content, now or in an earlier version.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import path_exists

SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` is a text that every match contains; texts without it are not searched.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    hint: str | None = None


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?", hint="PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, rule: Rule, kind_no: int) -> Column:
    """Spans of a rule in code points: lengths of the matches and of the pieces between them, summed up."""
    pattern = F.lit(rule.pattern)
    pieces = F.transform(F.split(text, rule.pattern, -1), lambda p: F.char_length(p))
    matches = F.transform(F.regexp_extract_all(text, pattern, 0), lambda m: F.char_length(m))
    checked = F.transform(F.regexp_extract_all(text, pattern, rule.group), lambda m: F.char_length(m))

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["piece"]
        end = start + item["match"]
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(
            end.alias("at"),
            F.when(item["checked"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    items = F.slice(F.arrays_zip(pieces.alias("piece"), matches.alias("match"), checked.alias("checked")), 1, F.size(matches))
    found = F.aggregate(items, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda s: s["spans"])
    likely = text.rlike(rule.pattern) if rule.hint is None else text.contains(rule.hint)
    return F.when(likely, found).otherwise(F.array().cast(SPANS))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of secrets in a text, by start, then by the order of the rules."""
    return F.array_sort(F.concat(*(_spans(text, rule, k) for k, rule in enumerate(rules))))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return their findings.

    ``versions`` has one row per historical version of a file: ``text`` and any columns
    that name it.  ``ledger`` is the path of the ledger table; it is created when missing.
    Returns those columns without ``text``, plus ``blob`` (SHA-256 of the content) and
    ``spans``.  A null text counts as empty.  Repeated rows are returned as often as they
    come, but their content is scanned once.  An empty table gives an empty result.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    names = [F.col(f"`{c}`") for c in versions.columns if c not in ("text", "blob", "spans")]
    contents = versions.select(blob.alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).where(F.col("rules") == version).select("blob")
        contents = contents.join(seen, "blob", "left_anti")
    contents.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans")).write.mode("append").parquet(ledger)
    found = spark.read.parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0)).select("blob", "spans")
    return versions.select(*names, blob.alias("blob")).join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
