"""Secrets in every version of a corpus, found by scanning each distinct text once.

The ledger is a table of the texts scanned so far, addressed by their content: one row per
text and version of the rules, with the spans found.  A run scans only the pairs of text and
rules that the ledger lacks, and joins the findings back to every row that holds the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns by kind.  Changing one needs a new RULES_VERSION, so that old texts are scanned again.
RULES_VERSION = "1"
RULES = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
#: An assigned value counts from this length on.
VALUE_CHARS = 12
MASK = "[REDACTED]"
SPAN = "struct<start: int, kind: int, end: int>"
LEDGER_SCHEMA = f"blob string, rules string, spans array<{SPAN}>"


def hits(text: Column, kind: str) -> Column:
    return F.regexp_extract_all(text, F.lit(RULES[kind]), F.lit(0))


def value_of(hit: Column, kind: str) -> Column:
    return F.regexp_extract(hit, RULES[kind], 2) if kind == "assign" else hit


def is_secret(hit: Column, kind: str) -> Column:
    return F.length(value_of(hit, kind)) >= VALUE_CHARS if kind == "assign" else F.lit(True)


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """(blob, spans) of distinct texts (columns blob and content), also of those without a
    finding.  Spans count code points, end exclusive, in order of start and kind.

    Spark returns matches without their place, so that is summed up from the lengths of the
    matches and of the text between them."""
    kinds = list(RULES)
    found = blobs.select("blob", "content", *[hits(F.col("content"), kind).alias(kind) for kind in kinds])

    def pieces(i: int, kind: str) -> Column:
        between = F.slice(F.split("content", RULES[kind], -1), F.lit(1), F.size(kind))
        rows = F.zip_with(between, kind, lambda gap, hit: F.struct(
            F.lit(i).alias("kind"), F.length(gap).alias("gap"), F.length(hit).alias("length"), is_secret(hit, kind).alias("secret")))
        return F.when(F.size(kind) > 0, rows).otherwise(F.array().cast("array<struct<kind: int, gap: int, length: int, secret: boolean>>"))

    rows = found.select("blob", F.posexplode_outer(F.concat(*[pieces(i, kind) for i, kind in enumerate(kinds)])).alias("at", "hit"))
    so_far = Window.partitionBy("blob", "hit.kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("hit.gap") + F.col("hit.length")).over(so_far).cast("int"))
    span = F.struct((F.col("end") - F.col("hit.length")).alias("start"), F.col("hit.kind").alias("kind"), "end")
    return rows.groupBy("blob").agg(F.array_sort(F.collect_list(F.when(F.col("hit.secret"), span))).alias("spans"))


def find_secrets(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, blob, spans) for every row of ``versions``: the hash of its text, and the secrets in
    it as (start, kind, end) with ``kind`` a place in ``RULES``.

    ``ledger`` is a folder on shared storage; it is created if missing and gains the texts
    that it lacked.  Null texts count as empty and have no spans.  Each repeated row gets its
    findings, one id may have many versions, and extra columns are ignored."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    content = F.coalesce(text_col, F.lit(""))
    rows = versions.select(F.col(id_col), content.alias("content"), F.sha2(content, 256).alias("blob"))
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).filter(F.col("rules") == RULES_VERSION)
    unseen = rows.groupBy("blob").agg(F.any_value("content").alias("content")).join(known.select("blob"), "blob", "left_anti")
    scan_blobs(unseen).select("blob", F.lit(RULES_VERSION).alias("rules"), "spans").write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).filter(F.col("rules") == RULES_VERSION)
    return rows.select(id_col, "blob").join(findings.dropDuplicates(["blob"]).select("blob", "spans"), "blob").select(id_col, "blob", "spans")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, RULES))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == list(RULES).index(kind))).cast("long")


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with the secrets at ``spans``, as :func:`find_secrets` returns them, replaced by
    ``MASK``; the name that a secret was assigned to stays.  Overlapping secrets get one mask."""

    def place(span: Column) -> Column:
        hit = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        value = F.when(span["kind"] == list(RULES).index("assign"), value_of(hit, "assign")).otherwise(hit)
        return F.struct((span["end"] - F.length(value)).alias("start"), span["end"].alias("end"))

    def state(clean: Column, at: Column) -> Column:
        return F.struct(clean.alias("clean"), at.alias("at"))

    def add(done: Column, secret: Column) -> Column:
        before = F.substring(text, done["at"] + 1, secret["start"] - done["at"])
        return F.when(secret["start"] < done["at"], state(done["clean"], F.greatest(done["at"], secret["end"]))).otherwise(
            state(F.concat(done["clean"], before, F.lit(MASK)), secret["end"]))

    def finish(done: Column) -> Column:
        return F.concat(done["clean"], F.substring(text, done["at"] + 1, F.length(text)))

    places = F.array_sort(F.transform(spans, place))
    return F.when(F.size(spans) > 0, F.aggregate(places, state(F.lit(""), F.lit(0)), add, finish)).otherwise(text)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every secret in their texts replaced by ``MASK``; the name that a
    secret was assigned to stays.  Null texts stay null."""
    for kind in RULES:

        def masked(hit: Column, kind: str = kind) -> Column:
            name = F.substring(hit, F.lit(1), F.length(hit) - F.length(value_of(hit, kind)))
            return F.when(is_secret(hit, kind), F.concat(name, F.lit(MASK))).otherwise(hit)

        between = F.split(text_col, RULES[kind], -1)
        parts = F.zip_with(between, hits(F.col(text_col), kind), lambda gap, hit: F.concat(gap, F.coalesce(masked(hit), F.lit(""))))
        docs = docs.withColumn(text_col, F.array_join(parts, ""))
    return docs
