"""Finding secrets in text versions through a ledger, so that nothing is scanned twice.

Each version of a document is addressed by the SHA-256 of its text (its blob). The ledger
is a Parquet table with one row per blob and scan: the rule versions applied and the spans
found. A scan first looks up which pairs of blob and rule version the ledger lacks, applies
just those, appends the findings, and joins them back to every row that has the blob.
Everything runs as column expressions.

Spans are positions in characters, the end exclusive. A null text counts as empty. Repeated
rows and equal texts share one scan and each get its findings. Only the id and text columns
are read.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text
from tidemark.llm.slot_filter import part_by_keys
from tidemark.session import ensure_checkpoint_dir

SPANS = "array<struct<start:int,end:int,rule:string>>"


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}-{zlib.crc32(repr(self[1:]).encode()):08x}"


#: In the order in which kinds are listed when they start at the same place.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 1),
    Rule("hex", r"[0-9a-f]{24,}", 0, 1),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def _matches(text: Column, rule: Rule) -> Column:
    """Each match's length, its group's length, and the length of the text since the match before."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    wanted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)), F.length)
    return F.arrays_zip(between.alias("gap"), F.transform(found, F.length).alias("size"), F.transform(wanted, F.length).alias("wanted"))


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blob``, ``text`` and the rule versions ``missing`` from the ledger.

    Texts are read where they lie; only the lengths found in them are shuffled. A running sum
    over a text's matches gives their positions.
    """
    hits = [F.when(F.array_contains("missing", r.version) & F.col("text").rlike(r.pattern),
                   F.struct(F.lit(r.version).alias("rule"), F.lit(r.least).alias("least"), _matches(F.col("text"), r).alias("matches")))
            for r in rules]
    # Texts without a match keep one row, and copies of a text leave one.
    hits = texts.select("blob", "missing", F.explode_outer(F.array_compact(F.array(*hits))).alias("hit"))
    hits = hits.select("blob", "missing", "hit.*").dropDuplicates(["blob", "rule"])
    listed = hits.select("blob", "missing", "rule", "least", F.posexplode_outer("matches").alias("place", "match"))
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far).cast("int")
    spans = listed.withColumn("end", end).withColumn("span", F.when(F.col("match.wanted") >= F.col("least"), F.struct(
        (F.col("end") - F.col("match.size")).alias("start"), "end", "rule")))
    return spans.groupBy("blob").agg(F.first("missing").alias("rules"), F.collect_list("span").cast(SPANS).alias("spans"))


def scan_blobs(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks and append it; return the blobs' spans under ``rules``.

    What other versions of a rule found stays in the ledger and isn't returned.
    """
    spark, versions = docs.sparkSession, F.lit([r.version for r in rules])
    texts = docs.select(F.sha2("text", 256).alias("blob"), "text")
    schema = f"blob string, rules array<string>, spans {SPANS}"
    try:
        known = spark.read.schema(schema).parquet(ledger_path)
    except AnalysisException:  # nothing has been scanned yet
        texts = texts.withColumn("missing", versions)
    else:
        known = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("known"))
        pending = texts.select("blob").distinct().join(known, "blob", "left").select(
            "blob", F.array_except(versions, F.coalesce("known", F.lit([]).cast("array<string>"))).alias("missing"))
        texts = texts.join(pending.where(F.size("missing") > 0), "blob")
    _scan(texts, rules).write.mode("append").parquet(ledger_path)

    kinds = F.lit([r.kind for r in rules])

    def named(span: Column) -> Column:
        rank = F.array_position(versions, span["rule"]).cast("int")
        return F.struct(span["start"].alias("start"), rank.alias("rank"), span["end"].alias("end"), F.element_at(kinds, rank).alias("kind"))

    current = F.transform(F.filter("spans", lambda span: F.array_contains(versions, span["rule"])), named)
    ledger = spark.read.schema(schema).parquet(ledger_path).where(F.arrays_overlap("rules", versions))
    return ledger.groupBy("blob").agg(F.array_distinct(F.array_sort(F.flatten(F.collect_list(current)))).alias("spans"))


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts by base kind, the digest of the base spans, and all spans as text."""
    docs = id_and_text(docs, id_col, text_col)
    base = [r.kind for r in RULES[:3]]
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return (docs.select("doc_id", F.sha2("text", 256).alias("blob")).join(scan_blobs(docs, ledger_path), "blob")
            .select("doc_id", *counts, F.sha2(_listed(_of_kinds(base)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")))


def redact_secrets(docs: DataFrame, ledger_path: str, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; overlapping spans give one mark.

    Only texts that may hold a secret are shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = scan_blobs(docs.select(text.alias("text")), ledger_path).where(F.size("spans") > 0)
    blobs = blobs.select(F.col("blob").alias("key"), "spans").checkpoint()
    old = F.col("row")[text_col]

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(old, state["end"] + 1, span["start"] - state["end"])
        clean = F.when(span["start"] < state["end"], state["clean"]).otherwise(F.concat(state["clean"], gap, F.lit(mark)))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), clean.alias("clean"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit("").alias("clean")), step,
                        lambda state: F.concat(state["clean"], F.substring(old, state["end"] + 1, F.length(old))))
    maybe, others = part_by_keys(docs, F.sha2(text, 256), blobs)
    maybe = maybe.join(blobs, "key", "left").select(F.col("row").withField(text_col, F.when(F.col("spans").isNull(), old).otherwise(clean)).alias("row"))
    return others.unionByName(maybe).select("row.*")
