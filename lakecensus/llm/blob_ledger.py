"""Secret scans that never look at the same content twice.

Every version of every file is addressed by the SHA-256 of its content. A
ledger table keeps, for each (content, rule version) that was scanned, the
spans found; a scan reads only pairs that the ledger lacks, appends their
results, and joins the findings back to all places that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecensus.session import path_exists

LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` is a quick pattern that every text with such a match contains. Change ``version`` with the rule, so that old content is scanned again.
    """

    kind: str
    pattern: str
    least: int
    hint: str
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        hint=r"(?i:passw|secret|token|api_?key)",
        group=1,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20, hint="AKIA[A-Z0-9]{16}"),
    Rule("hex", "[0-9a-f]+", least=24, hint="[0-9a-f]{24}"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches ``text``: leftmost non-overlapping matches, counted in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    spans = "array<struct<start:int,end:int>>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        kept = F.char_length(piece["value"]) >= rule.least
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(spans)
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(spans)
    all_found = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.rlike(text, F.lit(rule.hint)), all_found).otherwise(none)


def scan(versions: DataFrame, content: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secrets``: the ``(kind, start, end)`` spans in ``content``, by start, then rule order.

    ``ledger`` is the folder of the ledger table; it is created if absent
    and extended by what this call had to scan. Null content counts as
    empty. Repeated rows and repeated content stay and get equal findings.
    """
    spark = versions.sparkSession
    names = [r.name for r in rules]
    blob = F.unhex(F.sha2(F.coalesce(content, F.lit("")).cast("binary"), 256))
    blobs = versions.select(blob.alias("blob"), F.coalesce(content, F.lit("")).alias("content"))
    known = path_exists(spark, f"{ledger}/_SUCCESS")
    if known:
        done = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule").isin(names))
        seen = done.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").where(F.coalesce(F.size("seen"), F.lit(0)) < len(names))
    else:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    todo = blobs.groupBy("blob").agg(F.any_value("content").alias("content"), F.any_value("seen").alias("seen"))
    due = [F.when(~F.array_contains(F.coalesce("seen", F.array().cast("array<string>")), r.name),
                  F.struct(F.lit(r.name).alias("rule"), find_spans(F.col("content"), r).alias("spans"))) for r in rules]
    scanned = todo.select("blob", F.explode(F.array_compact(F.array(*due))).alias("scan")).select("blob", "scan.rule", "scan.spans")
    scanned.write.mode("append").parquet(ledger)

    kind = F.create_map(*[F.lit(v) for r in rules for v in (r.name, r.kind)])
    order = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (r.name, i)])
    # Pairs scanned twice by jobs that ran side by side count once.
    findings = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        .where(F.col("rule").isin(names) & (F.size("spans") > 0))
        .groupBy("blob", "rule").agg(F.any_value("spans").alias("spans"))
        .select("blob", F.transform("spans", lambda s: F.struct(s["start"], order[F.col("rule")].alias("rank"), s["end"], kind[F.col("rule")].alias("kind"))).alias("spans"))
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("_found"))
    )
    secrets = F.transform(F.coalesce("_found", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")),
                          lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (
        versions.withColumn("_blob", blob)
        .join(findings.withColumnRenamed("blob", "_blob"), "_blob", "left")
        .withColumn("secrets", secrets)
        .drop("_blob", "_found")
    )
