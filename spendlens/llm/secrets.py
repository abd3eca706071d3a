"""Secrets in texts, found once per distinct content and rule version.

Every text is a blob named by its SHA-256.  A ledger on shared storage holds the
findings of each blob under each version of the rules; a scan looks only at
pairs of blob and version that the ledger lacks, appends them, and joins the
findings back to every path that has the blob.  All of it is built from
DataFrame functions.

Kinds, in the order in which spans with the same start are listed:

- ``assign``: a password, secret, token or API key set to a value of 6 or more characters;
- ``access``: an access key id, ``AKIA`` and 16 or more capitals and digits;
- ``hex``: 24 or more lower-case hexadecimal digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .spans import SPANS


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int
    least: int  # characters that the group must have


#: Numbers that are added up in one list.
BLOCK = 100
#: Version of RULES in the ledger; raise it with every change of a rule.
RULES_VERSION = 1
RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
]


def _bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_totals(numbers: Column) -> Column:
    """The total up to each number of an array.

    Each step copies the list that it adds to, so totals are made for blocks of
    numbers, and added to those of the blocks before.
    """
    def totals(part: Column, base: Column) -> Column:
        return F.aggregate(part, F.array(base), lambda made, x: F.concat(made, F.array(F.element_at(made, -1) + x)))

    def joined(blocks: Column) -> Column:
        bases = totals(F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)), F.lit(0))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("part"), F.slice(bases, 1, F.size(blocks)).alias("base")),
                                     lambda b: F.slice(totals(b["part"], b["base"]), 2, BLOCK)))

    in_blocks = lambda n: F.transform(F.sequence(F.lit(0), F.floor(F.size(n) / BLOCK).cast("int")), lambda i: F.slice(n, i * BLOCK + 1, BLOCK))
    return _bound(numbers, lambda n: _bound(in_blocks(n), joined))


def _rule_spans(text: Column, rule: Rule) -> Column:
    """Spans of one rule: the text between matches and the matches themselves give the offsets."""
    parts = F.transform(F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value")),
        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["hit"]), F.lit(0)).alias("hit"), F.length(p["value"]).alias("value")))
    nothing = F.array().cast(SPANS)

    def spans(parts: Column) -> Column:
        ends = _running_totals(F.transform(parts, lambda p: p["gap"] + p["hit"]))
        long_enough = F.filter(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda x: x["part"]["value"] >= rule.least)
        return F.transform(long_enough, lambda x: F.struct(
            F.lit(rule.kind).alias("kind"), (x["end"] - x["part"]["hit"]).alias("start"), x["end"].alias("end")))

    return F.when(text.rlike(rule.pattern), _bound(parts, spans)).otherwise(nothing)


def secret_spans(text: Column, rules: list[Rule] | None = None) -> Column:
    """All spans of ``text``, by start, then in the order of the rules.  Null has none."""
    rules = rules or RULES
    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))))
    text = F.coalesce(text, F.lit(""))
    keyed = F.transform(F.concat(*(_rule_spans(text, r) for r in rules)), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def _read_ledger(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col("rules_version") == version).select("blob", "secret_spans")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_secrets(versions: DataFrame, ledger: str, rules: list[Rule] | None = None, version: int = RULES_VERSION) -> DataFrame:
    """``versions`` with ``blob`` (SHA-256 of the text) and ``secret_spans``.

    ``versions`` has one row per path and version with its ``text``; null counts
    as empty.  Repeated rows stay, and columns named like the two new ones are
    replaced.  ``ledger`` is a folder on shared storage that later scans reuse;
    a scan that fails leaves it as it was.
    """
    spark = versions.sparkSession
    known = _read_ledger(spark, ledger, version)
    texts = (versions.select(F.coalesce("text", F.lit("")).alias("text")).distinct()
             .select(F.sha2("text", 256).alias("blob"), "text"))
    unseen = texts if known is None else texts.join(known, "blob", "left_anti")
    (unseen.select("blob", F.lit(version).alias("rules_version"), secret_spans(F.col("text"), rules).alias("secret_spans"))
     .write.mode("append").parquet(ledger))
    paths = versions.drop("blob", "secret_spans").withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    # Scans that ran at the same time may both have added a blob.
    findings = stored(_read_ledger(spark, ledger, version).dropDuplicates(["blob"]), "findings")
    return paths.join(findings, "blob")
