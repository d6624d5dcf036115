"""Secrets in texts, told apart by who holds them, in DataFrame operations only.

Patterns find candidates.  Over the whole corpus each candidate value is counted by distinct repositories and owners:
one that several of both hold in texts of their own is an example copied from documentation, any other looks live.
Copies of one text, edited ones included, count as one text, so that copying a document doesn't hide what it leaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.storage import stored

#: kind: pattern, group that holds the value, least length of the value
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Long values without a telling context.  They count as found only if they mix letters and digits and have one owner.
BARE = (r"[A-Za-z0-9+/_=-]{24,}", 0, 24)
#: Two texts are copies if a band of min-hashes of their three-word runs agrees: at a similarity of 0.8 in 997 of 1,000
#: cases, at 0.1 in 8.
BANDS, BAND_VALUES = 8, 3


PIECES = "array<struct<number:int,index:int,gap:int,size:int,value:string>>"


def _pieces(number: int, pattern: str, group: int, least: int, mixed: bool = False) -> Column:
    """All matches in order, each with the text's length since the last one; value is the hash of a candidate, else null."""
    p = F.lit(pattern)
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", p, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", p, F.lit(group)).alias("value"))
    candidate = lambda v: (F.length(v) >= least) & ((v.rlike("[0-9]") & v.rlike("[A-Za-z]")) if mixed else F.lit(True))
    pieces = F.transform(F.filter(parts, lambda m: m["match"].isNotNull()), lambda m, i: F.struct(
        F.lit(number).alias("number"), i.alias("index"), F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"),
        F.when(candidate(m["value"]), F.sha2(m["value"], 256)).alias("value")))
    return F.when(F.col("text").rlike(pattern), pieces).otherwise(F.array()).cast(PIECES)


def _placed(found: DataFrame) -> DataFrame:
    """One row for each candidate with its place in the text, in code points.

    A bare value that another pattern has found already, with the name before it, isn't counted again.  Matches of one
    pattern don't overlap, so only the last one that starts before a value's end can cover it.
    """
    bare = len(PATTERNS)
    so_far = Window.partitionBy("row", "number").orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    spans = (found.where(F.size("pieces") > 0).select("row", "repository", "owner", F.inline("pieces"))
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
             .withColumn("start", F.col("end") - F.col("size")).where("value is not null"))
    is_bare = F.col("number") == bare
    before = Window.partitionBy("row").orderBy(F.when(is_bare, F.col("end")).otherwise(F.col("start")), F.when(is_bare, 0).otherwise(1)).rowsBetween(Window.unboundedPreceding, 0)
    for i in range(bare):
        spans = spans.withColumn(f"_last{i}", F.last(F.when(F.col("number") == i, F.struct("start", "end")), ignorenulls=True).over(before))
    covered = F.lit(False)
    for i, kind in enumerate(PATTERNS):
        last = F.col(f"_last{i}")
        covered = covered | F.coalesce((last["end"] >= F.col("end")) & (F.lit(kind == "assign") | (last["start"] <= F.col("start"))), F.lit(False))
    kind = F.element_at(F.array(*[F.lit(k) for k in [*PATTERNS, "bare"]]), F.col("number") + 1)
    return spans.where(~is_bare | ~covered).select("row", "repository", "owner", "number", kind.alias("kind"), "start", "end", "value")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _with_bands(found: DataFrame) -> DataFrame:
    """Add ``bands``, the min-hash bands of each text that has candidates; null for the others."""
    later = lambda k: F.slice("words", k, F.greatest(F.size("words"), F.lit(0)))
    least = lambda k: F.array_min(F.transform("runs", lambda run: F.xxhash64(run, F.lit(k))))
    bands = [F.xxhash64(F.lit(b), *[least(b * BAND_VALUES + k) for k in range(BAND_VALUES)]) for b in range(BANDS)]
    return (found.withColumn("words", F.when(F.exists("pieces", lambda m: m["value"].isNotNull()), F.split(F.lower("text"), r"\s+")))
            .withColumn("runs", F.transform(F.arrays_zip("words", later(2).alias("second"), later(3).alias("third")), lambda run: F.xxhash64(run)))
            .withColumn("bands", F.when(F.col("runs").isNotNull(), F.array(*bands))).drop("words", "runs"))


def _distinct_texts(candidates: DataFrame) -> DataFrame:
    """value and texts: how many texts hold it, copies counted once.  A text counts if no earlier row shares a band with it."""
    firsts = (candidates.select("value", "row", F.explode("bands").alias("band"))
              .groupBy("value", "band").agg(F.min("row").alias("row")))
    return firsts.groupBy("value", "row").agg(F.count("*").alias("n")).where(F.col("n") == BANDS).groupBy("value").agg(F.count("*").alias("texts"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 1, max_repositories: int = 2) -> DataFrame:
    """Spans of likely secrets in every text; null counts as empty.

    Returns one row per row of ``docs``: doc_id, n_assign, n_access, n_hex, base (those spans as ``kind:start:end``, by
    start, comma-joined), spans (the same with the bare values that the ownership counts add) and n_live (spans whose
    value is no example).  An example is held by more than ``max_owners`` owners and in more than ``max_repositories``
    repositories, with as many texts that aren't copies of each other.  A null repository or owner counts as one of its own.
    """
    texts = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
                        F.coalesce("text", F.lit("")).alias("text"))
    pieces = F.concat(*[_pieces(i, *p) for i, p in enumerate(PATTERNS.values())], _pieces(len(PATTERNS), *BARE, mixed=True))
    scanned = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", "text", pieces.alias("pieces"))
    found = stored(_with_bands(scanned).drop("text"), "candidates")
    candidates = stored(_placed(found), "secret-spans")

    holders = candidates.groupBy("value", "repository", "owner").agg(F.lit(1).alias("one"))
    by_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owners = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    example = (F.least("owners", "texts") > max_owners) & (F.least("repositories", "texts") > max_repositories)
    banded = candidates.select("value", "row").distinct().join(found.where("bands is not null").select("row", "bands"), "row")
    live_values = owners.join(_distinct_texts(banded), "value").where(~example).select("value", F.lit(True).alias("live"))
    span, base = F.struct("start", "number", "end", "kind"), F.col("kind") != "bare"
    told = candidates.join(live_values, "value", "left").groupBy("row").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in PATTERNS], F.count("live").alias("n_live"),
        _listed(F.collect_list(F.when(base, span))).alias("base"), _listed(F.collect_list(F.when(base | F.col("live"), span))).alias("spans"))
    counts, lists = [f"n_{kind}" for kind in PATTERNS], ["base", "spans"]
    return (found.select("row", "doc_id").join(told, "row", "left")
            .select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], *[F.coalesce(c, F.lit("")).alias(c) for c in lists],
                    F.coalesce("n_live", F.lit(0)).alias("n_live")))
