"""Credential scans: certain finds, and weak parts that only count together.

Three patterns find credentials that stand alone: assignments to a telling name, cloud access
keys and long hexadecimal runs.  Weaker parts (an account name, a value assigned to a short
name such as `pwd`, the address of a service) are common in clean text.  They are reported only
when a complementary part lies in the same scope, with at most SCOPE characters between the two:
an interval join links identifiers, secrets and endpoints of one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize

SCOPE = 200
NAME_STARTS = r"(?<![\p{L}\p{N}])"  # also behind a prefix that ends with _ or -, as in DB_PASS

# kind: (pattern, group measured, its least length, role in linking); kinds stand in order of report
CERTAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, "identifier"),
    "hex": (r"[0-9a-f]{32,}", 0, 32, "secret"),
}
WEAK = {
    "weak_id": (NAME_STARTS + r"""(?i:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", 0, 0, "identifier"),
    "weak_secret": (NAME_STARTS + r"""(?i:secret[_-]?access[_-]?key|pwd|pass|key|auth|credentials?)["']?\x20*[:=]\x20*["']?[^\s"']{6,}""", 0, 0, "secret"),
    "endpoint": (r"(?:\b[a-z][a-z0-9+]{1,12}://[\w.-]++(?::\d+)?|(?<![\w.-])(?=[\w-]++\.[\w-])[\w.-]++:\d{2,5})", 0, 0, "endpoint"),
}
KINDS = CERTAIN | WEAK
SPAN = "struct<start:int,kind_order:int,kind:string,end:int>"
STRETCH = 64


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `certain` and `linked`, both arrays of spans.

    A span has start and end (code points, end exclusive), kind, and kind_order; arrays are
    sorted by start, then kind_order.  Null and empty texts have no spans.  Rows are told apart
    by position, so repeated rows and null ids are scanned like any others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialize(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.array_sort(F.concat(*[_spans(text, k) for k in CERTAIN])).alias("certain"),
        F.concat(*[_spans(text, k) for k in WEAK]).alias("weak")), "credential-parts")
    linked = _linked(found).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("linked"))
    return found.join(linked, "row", "left").select(
        F.col("id").alias(id_col), "certain", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked"))


def _spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches: each starts after all gaps and matches before it.

    An array grows by being copied, so spans are gathered in stretches of STRETCH matches: a text
    full of matches takes time in proportion to their number.
    """
    pattern, group, least, _ = KINDS[kind]
    regex, order, none = F.lit(pattern), list(KINDS).index(kind), F.array().cast(f"array<{SPAN}>")
    measures = {"gap": F.split(text, pattern, -1), "hit": F.regexp_extract_all(text, regex, F.lit(0))}
    if group:
        measures["size"] = F.regexp_extract_all(text, regex, F.lit(group))
    steps = F.arrays_zip(*[F.transform(m, F.length).alias(k) for k, m in measures.items()])  # the last gap has no match

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        (start + step["hit"]).alias("end"))
        return F.struct((start + step["hit"]).alias("at"),
                        F.concat(state["spans"], F.when(step["size" if group else "hit"] >= least, F.array(span)).otherwise(none)).alias("spans"))

    def add_stretch(state: Column, stretch: Column) -> Column:
        begin = F.struct(state["last"]["at"].alias("at"), none.alias("spans"))
        return F.struct(F.aggregate(stretch, begin, add).alias("last"), F.concat(state["done"], F.array(state["last"]["spans"])).alias("done"))

    stretches = F.transform(F.array(steps), lambda all_steps: F.transform(
        F.sequence(F.lit(1), F.size(all_steps), F.lit(STRETCH)), lambda first: F.slice(all_steps, first, STRETCH)))[0]
    empty = F.struct(F.struct(F.lit(0).alias("at"), none.alias("spans")).alias("last"), F.array().cast(f"array<array<{SPAN}>>").alias("done"))
    spans = F.aggregate(stretches, empty, add_stretch, lambda s: F.flatten(F.concat(s["done"], F.array(s["last"]["spans"]))))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _linked(found: DataFrame) -> DataFrame:
    """(row, span) of the weak parts that have a complementary part within SCOPE characters."""
    role = F.create_map(*[F.lit(x) for k, v in KINDS.items() for x in (k, v[3])])
    suspects = found.where(F.size("weak") > 0)
    parts = suspects.select("row", F.explode(F.concat("certain", "weak")).alias("span")).select(
        "row", "span", role[F.col("span.kind")].alias("role"),
        F.floor(F.col("span.start") / SCOPE).alias("first"), F.floor(F.col("span.end") / SCOPE).alias("last"))
    weak = parts.where(F.col("span.kind").isin(*WEAK)).select(
        "row", "span", "role", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("scope"))
    other = parts.select("row", F.explode(F.sequence("first", "last")).alias("scope"), F.col("role").alias("other_role"), F.col("span").alias("other_span"))
    near = F.greatest("span.start", "other_span.start") - F.least("span.end", "other_span.end") <= SCOPE
    complementary = (F.col("role") != F.col("other_role")) & ((F.col("role") == "secret") | (F.col("other_role") == "secret"))
    met = weak.alias("w").join(other.alias("o"), (F.col("w.row") == F.col("o.row")) & (F.col("w.scope") == F.col("o.scope"))
                               & near & complementary, "left_semi")
    return met.select("row", "span").distinct()
