"""Search for credentials in texts, with corpus-wide evidence of who owns them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: what to match, and the least length of the group that counts."""

    kind: str
    regex: str
    group: int
    least: int


#: Kinds found wherever they occur, in the order in which equal starts are listed.
NAMED = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    Pattern("hex", r"[0-9a-f]+", 0, 16),
)
#: Long strings with digits and capitals, whose owners tell credentials from published strings.
OPAQUE = Pattern("owned", r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{20,}", 0, 20)
_MIXED = r"(?s)^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"


def matches(text: Column, pattern: Pattern) -> Column:
    """The pattern's leftmost matches that don't overlap, as structs of start, end and value.

    Offsets count characters, the end is exclusive, and matches whose group is too short
    are dropped after matching. Starts add up the lengths of what lies between matches.
    """
    regex = F.lit(pattern.regex)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(pattern.group)) if pattern.group else whole
    parts = F.arrays_zip(F.split(text, pattern.regex, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        at = state["at"] + F.char_length(part["gap"])
        end = at + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(at.alias("start"), end.alias("end"), part["value"].alias("value"))
        fits = F.char_length(part["value"]) >= pattern.least
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, step)["found"]
    return F.when(F.regexp_like(text, regex), found).otherwise(start["found"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                 least_copied: int = 3) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of structs with kind, start, end, use,
    reused, owners and repositories.

    Spans are sorted by start, then kind. An "owned" span is a long opaque string that no
    named span touches. ``use`` tells what the whole corpus says of a value: "copied" if
    at least ``least_copied`` owners hold it, which marks published examples, or else
    "live". Each document counts as one repository of its owner, however often it repeats a
    value; a null owner counts as one more owner. ``reused`` tells that an owner holds the
    value in several repositories, all of which a new credential has to reach. Null and empty texts have no spans, and rows that repeat an id each get the
    spans of all of them. Other columns are ignored.

    Values are hashed before they leave their row. Owners are counted after aggregates by
    value, owner and document, so a value in every document weighs one row per owner.
    """
    text = F.coalesce(text_column, F.lit(""))
    named = [_spans(matches(text, p), i, p.kind) for i, p in enumerate(NAMED)]
    mixed = F.filter(matches(text, OPAQUE), lambda s: F.regexp_like(s["value"], F.lit(_MIXED)))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(owner_column).cast("string"), F.lit("\0")).alias("owner"),
        F.flatten(F.array(*named)).alias("named"),
        _spans(mixed, len(NAMED), OPAQUE.kind).alias("opaque"),
    ).withColumn("opaque", F.filter("opaque", lambda o: ~F.exists("named", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))))
    rows = rows.select("doc_id", "owner", F.concat("named", "opaque").alias("spans"))

    held = rows.select("doc_id", "owner", F.explode("spans").alias("span"))
    places = held.select(F.col("span.value").alias("value"), "owner", "doc_id").distinct()
    owners = places.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    judged = held.join(owners, F.col("span.value") == F.col("value"))
    use = F.when(F.col("owners") >= least_copied, "copied").otherwise("live")
    by_doc = judged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("span.start").alias("start"), F.col("span.rank").alias("rank"), F.col("span.end").alias("end"),
        F.col("span.kind").alias("kind"), use.alias("use"),
        (F.col("repositories") > F.col("owners")).alias("reused"), "owners", "repositories"))).alias("spans"))
    by_doc = by_doc.withColumnRenamed("doc_id", "_of")
    return docs.select(F.col(id_column).alias("doc_id")).join(
        by_doc, F.col("doc_id").eqNullSafe(F.col("_of")), "left"
    ).select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.xxhash64(s["value"]).alias("value")))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
