"""Secret scans over an incremental blob ledger.

A corpus keeps many versions and copies of the same text.  Each text is a blob,
addressed by its SHA-256; the ledger records which blobs were scanned under
which version of the rules, and what was found.  A run scans only the (blob,
rule version) pairs the ledger lacks, each once however many paths hold it,
and joins the findings back to every path.  All of it is DataFrame operations.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgekit.llm.corpus import read_table
from lodgekit.session import run_dir

LEDGER_SCHEMA = (
    "rule_version string, blob string, "
    "spans array<struct<start: int, kind_order: int, kind: string, end: int, clear_from: int>>"
)
MASK = "[secret]"


class SecretRule(NamedTuple):
    """``pattern`` matches leftmost and non-overlapping; shorter matches of its ``group`` are dropped afterwards."""

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1


_GAP = r"(?:\s|\\[nr])++"
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: A private key from its BEGIN line through its END line, or, where that is missing, to the end of its
#: base64 lines.  Line breaks may be written as ``\n``.  Possessive repeats keep long keys off the stack.
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}"
    rf"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}"
    rf"|(?:{_GAP}[A-Z][A-Za-z-]*+:[^\r\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/=]{{20,}}+)++"
    r"(?:[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+[A-Za-z0-9+/]{1,19}+={0,2}+(?=[ \t]*+(?:[\r\n\\]|\z)))?+)?+"
)

#: Credential formats: the general ones first, then vendors' published token formats.
RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", PRIVATE_KEY),
)


def rule_version(rules: tuple[SecretRule, ...] = RULES) -> str:
    """Changes whenever a rule does, so that old ledger entries no longer count."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _pieces(rule: SecretRule, order: int) -> Column:
    """One entry per match: the characters before it since the last match, and its own."""
    gaps = F.split("text", rule.pattern, -1)
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    both = F.array(F.struct(gaps.alias("gaps"), hits.alias("hits")))
    entry = F.transform(
        both,
        lambda b: F.transform(
            b["hits"],
            lambda hit, i: F.struct(
                F.lit(order).alias("kind_order"),
                F.lit(rule.kind).alias("kind"),
                i.alias("i"),
                F.length(F.get(b["gaps"], i)).alias("gap"),
                F.length(hit).alias("chars"),
                (
                    F.length(hit if rule.group == 0 else F.regexp_extract(hit, rule.pattern, rule.group))
                    >= rule.least_chars
                ).alias("counts"),
            ),
        ),
    )[0]
    return F.when(F.col("text").rlike(rule.pattern), entry)


def scan_blobs(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``(blob, spans)`` of every blob in ``(blob, text)``; a clean blob has no spans.

    A blob in several rows counts once.  Offsets are running sums over a blob's matches, so a text with very many
    matches costs no more for each than one with a few.
    """
    matches = F.flatten(F.filter(F.array(*[_pieces(r, k) for k, r in enumerate(rules)]), lambda a: a.isNotNull()))
    # The matches are made unique rather than the texts, which would have to be sent for it.
    once = blobs.select("blob", matches.alias("matches")).dropDuplicates(["blob"])
    found = once.select("blob", F.explode_outer("matches").alias("m")).select("blob", "m.*")
    so_far = Window.partitionBy("blob", "kind_order").orderBy("i")
    by_start = Window.partitionBy("blob").orderBy("start", "kind_order")
    spans = (
        found.withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(so_far).cast("int"))
        .withColumn("start", F.col("end") - F.col("chars"))
        .where(F.col("counts").isNull() | F.col("counts"))
        .withColumn(
            "clear_from",
            F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .groupBy("blob")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(F.col("start").isNotNull(), F.struct("start", "kind_order", "kind", "end", "clear_from"))
                )
            ).alias("spans")
        )
    )
    return spans


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def read_findings(spark: SparkSession, ledger: str, version: str) -> DataFrame:
    """``(blob, spans)`` under one version of the rules, once for each blob even if overlapping runs scanned it twice."""
    entries = read_ledger(spark, ledger).where(F.col("rule_version") == version)
    return entries.select("blob", "spans").dropDuplicates(["blob"])


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, append it, and return the findings of this rule version.

    ``versions`` holds ``path`` and ``text``.  The newly seen blobs are found
    from hashes alone; only one path of each sends its text to the scan.
    A run that dies before its append commits leaves the ledger as it was.
    """
    spark = versions.sparkSession
    version = rule_version(rules)
    addressed = versions.select(F.col("path").cast("string").alias("path"), "text", blob_id(F.col("text")).alias("blob"))
    known = read_findings(spark, ledger, version)
    unseen = (
        addressed.groupBy("blob")
        .agg(F.min("path").alias("holder"))
        .join(known.select("blob"), "blob", "left_anti")
    )
    texts = addressed.alias("v").join(
        unseen.alias("u"), F.col("v.path").eqNullSafe(F.col("u.holder")) & (F.col("v.blob") == F.col("u.blob"))
    )
    texts = texts.select("v.blob", F.coalesce("v.text", F.lit("")).alias("text"))
    scan_blobs(texts, rules).select(F.lit(version).alias("rule_version"), "blob", "spans").write.mode("append").parquet(ledger)
    return read_findings(spark, ledger, version)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``(doc_id, blob, spans)`` for every row of ``docs``.

    Null and empty texts are one blob without findings; repeated rows each get
    their row; other columns are ignored.
    """
    findings = update_ledger(docs.select(F.col("doc_id").alias("path"), "text"), ledger, rules)
    return docs.select("doc_id", blob_id(F.col("text")).alias("blob")).join(findings, "blob", "left")


def mask_secrets(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mask and ``n_chars`` brought up to date."""
    findings = update_ledger(docs.select(F.col("doc_id").alias("path"), "text"), ledger, rules)
    dirty = findings.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    clean_text = F.concat(
        F.array_join(
            F.transform(
                "_spans",
                lambda s: F.concat(
                    F.substring("text", s["clear_from"] + 1, F.greatest(s["start"] - s["clear_from"], F.lit(0))),
                    F.when(s["end"] > s["clear_from"], F.lit(MASK)).otherwise(F.lit("")),
                ),
            ),
            "",
        ),
        F.substring("text", F.array_max(F.transform("_spans", lambda s: s["end"])) + 1, F.length("text")),
    )
    masked = docs.join(dirty, blob_id(F.col("text")) == F.col("_blob"), "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean_text)
    )
    if "n_chars" in docs.columns:
        masked = masked.withColumn(
            "n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        )
    return masked.select(docs.columns)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _digest(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, scanned through a ledger of this run."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, f"{run_dir(spark, 'secret-ledger')}/ledger")
    general = F.filter("spans", lambda s: s["kind_order"] < 3)
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_digest(general), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"),
    )
