"""Audience category insights: which product categories an advertiser's audience prefers.

Each exposure row carries the exposed user's category affinities as JSON
text.  Users are heavily skewed and rows repeat, so exposures are first
counted per distinct (advertiser, affinity text): the JSON is parsed and
exploded once per distinct text, not once per exposure, and the per-row
count travels along as a weight.  The category tree is a small fixed
dimension and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import number, whole_json

from ..functions.money import half_up_share

# Root categories an audience report singles out; all others are "Other".
DEFAULT_FOCUS_IDS = (2, 3, 4, 5)
DEFAULT_TOP_K = 5
OTHER_BUCKET = "Other"

_AFFINITY = T.ArrayType(T.StructType([T.StructField("value", T.StringType(), True),
                                      T.StructField("percent", T.StringType(), True)]))


def _int_of(text: Column) -> Column:
    dec = text.try_cast("decimal(38,10)")
    return F.coalesce(text.try_cast("int"), F.when(dec == F.floor(dec), dec.try_cast("int")))


def _elements(text: Column) -> Column:
    """Array of affinity elements, or NULL unless the text is a JSON array.

    An element that is not an object voids an array of objects, so such mixed
    arrays are read again element by element.
    """
    mixed = F.transform(whole_json(text, T.ArrayType(T.StringType())), lambda e: F.from_json(e, _AFFINITY.elementType))
    return F.coalesce(whole_json(text, _AFFINITY), mixed)


def affinity_explode(exposures: DataFrame) -> DataFrame:
    """One row per exposure and element of its affinity array, with 1-based position."""
    e = exposures.select("date_key", "advertiser_id", "flight_id", "user_id",
                         F.posexplode(_elements(F.col("categories"))).alias("pos", "el"))
    return e.select("date_key", "advertiser_id", "flight_id", "user_id",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    _int_of(F.col("el.value")).alias("category_id"),
                    number(F.col("el.percent"), "double").alias("percent"))


def category_impressions(exposures: DataFrame) -> DataFrame:
    """Exposures per (advertiser, category); a user exposed twice counts twice.

    Pre-aggregated per distinct affinity text before the explode.
    """
    weighted = exposures.groupBy("advertiser_id", "categories").agg(F.count(F.lit(1)).alias("_n"))
    ex = weighted.select("advertiser_id", "_n", F.explode(_elements(F.col("categories"))).alias("el"))
    return (ex.groupBy("advertiser_id", _int_of(F.col("el.value")).alias("category_id"))
              .agg(F.sum("_n").alias("impressions")))


def focus_category_impressions(counts: DataFrame, focus_ids=DEFAULT_FOCUS_IDS) -> DataFrame:
    return counts.where(F.col("category_id").isin(*focus_ids))


def _with_total(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("advertiser_id").agg(F.sum("impressions").alias("_total"))
    return counts.join(totals, "advertiser_id", "inner")


def focus_category_share(counts: DataFrame, focus_ids=DEFAULT_FOCUS_IDS) -> DataFrame:
    """Share of each focus category in the advertiser's total over all categories (unknown and NULL too)."""
    t = _with_total(counts).where(F.col("category_id").isin(*focus_ids))
    return t.select("advertiser_id", "category_id", "impressions",
                    half_up_share(F.col("impressions"), F.col("_total")).alias("share"))


def category_family_share(counts: DataFrame, tree: DataFrame, focus_ids=DEFAULT_FOCUS_IDS) -> DataFrame:
    """The same share, with names, for known focus categories and their direct children."""
    cats = F.broadcast(tree.select("category_id", F.col("name").alias("category_name"), "parent_id"))
    t = _with_total(counts).join(cats, "category_id", "inner")
    t = t.where(F.col("category_id").isin(*focus_ids) | F.col("parent_id").isin(*focus_ids))
    return t.select("advertiser_id", "category_id", "category_name", "parent_id", "impressions",
                    half_up_share(F.col("impressions"), F.col("_total")).alias("share"))


def subcategory_impressions(counts: DataFrame, tree: DataFrame) -> DataFrame:
    """Impressions of categories whose parent is itself a known category, with both names."""
    cats = F.broadcast(tree.select("category_id", F.col("name").alias("category_name"), "parent_id"))
    parents = F.broadcast(tree.select(F.col("category_id").alias("parent_id"), F.col("name").alias("parent_name")))
    j = counts.join(cats, "category_id", "inner").join(parents, "parent_id", "inner")
    return j.select("advertiser_id", "category_id", "category_name", "parent_id", "parent_name", "impressions")


def _rank_order() -> list[Column]:
    return [F.col("impressions").desc_nulls_last(), F.col("category_id").asc_nulls_last(),
            F.col("category_name").asc_nulls_last()]


def category_rank(counts: DataFrame, tree: DataFrame) -> DataFrame:
    """Every known category with its impressions per advertiser, ranked within (advertiser, parent).

    A used category gives one row per advertiser; an unused one a single row
    with NULL advertiser, id and impressions.  A root is its own parent name.
    """
    t = tree.select(F.col("category_id").alias("_cid"), F.col("name").alias("category_name"), "parent_id")
    parents = tree.select(F.col("category_id").alias("_pid"), F.col("name").alias("_pname"))
    used = counts.where(F.col("category_id").isNotNull())
    # Known categories in use join the (fixed-size) tree map-side; the unused
    # ones come from an anti-join against the used ids, themselves cut to ids
    # of the tree, so both broadcast sides stay bounded by the tree.
    matched = used.join(F.broadcast(t), used.category_id == t._cid, "inner")
    used_ids = (used.select(F.col("category_id").alias("_uid")).distinct()
                .join(F.broadcast(t.select(F.col("_cid").alias("_uid"))), "_uid", "left_semi"))
    unused = t.join(F.broadcast(used_ids), t._cid == used_ids._uid, "left_anti").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in used.schema.fields], *t.columns)
    j = matched.unionByName(unused)
    j = j.join(F.broadcast(parents), j.parent_id == parents._pid, "left")
    parent_name = F.when(F.col("parent_id") == 0, F.col("category_name")).otherwise(F.col("_pname"))
    j = j.select("advertiser_id", "category_id", "category_name", "parent_id", parent_name.alias("parent_name"),
                 "impressions")
    w = Window.partitionBy("advertiser_id", "parent_id").orderBy(*_rank_order())
    return j.withColumn("rank", F.row_number().over(w).cast("int"))


def focus_names_of(tree: DataFrame, focus_ids=DEFAULT_FOCUS_IDS) -> DataFrame:
    """Names of the focus categories, as a one-column table."""
    return tree.where(F.col("category_id").isin(*focus_ids)).select(F.col("name").alias("_fname")).distinct()


def bucketed(ranked: DataFrame, focus_names: DataFrame, focus_ids=DEFAULT_FOCUS_IDS) -> DataFrame:
    """Add bucket_id (parent if a focus category or 0, else -1) and bucket_name
    (parent name if a focus name, else Other); the two tests are independent."""
    j = ranked.join(F.broadcast(focus_names), ranked.parent_name == focus_names._fname, "left")
    bucket_id = F.when(F.col("parent_id").isin(*focus_ids, 0), F.col("parent_id")).otherwise(F.lit(-1))
    bucket_name = F.when(F.col("_fname").isNotNull(), F.col("parent_name")).otherwise(F.lit(OTHER_BUCKET))
    return j.withColumn("bucket_id", bucket_id.cast("int")).withColumn("bucket_name", bucket_name).drop("_fname")


def _names_table(spark, tree: DataFrame, focus_ids, focus_names) -> DataFrame:
    if focus_names is None:
        return focus_names_of(tree, focus_ids)
    return spark.createDataFrame([(n,) for n in sorted(set(focus_names))], "_fname string")


def top_categories_bucketed(ranked: DataFrame, tree: DataFrame, focus_ids=DEFAULT_FOCUS_IDS, focus_names=None,
                            k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top k per original parent, then bucketed."""
    names = _names_table(ranked.sparkSession, tree, focus_ids, focus_names)
    b = bucketed(ranked.where(F.col("rank") <= k), names, focus_ids)
    return b.select("advertiser_id", "category_id", "category_name", "parent_id", "parent_name", "bucket_id",
                    "bucket_name", "impressions", "rank")


def root_bucket_totals(top: DataFrame, advertiser_id: int) -> DataFrame:
    """One advertiser's top root categories summed by bucket name."""
    r = top.where((F.col("advertiser_id") == advertiser_id) & (F.col("parent_id") == 0))
    return r.groupBy("bucket_name").agg(F.sum("impressions").alias("impressions"))


def child_bucket_totals(ranked: DataFrame, tree: DataFrame, advertiser_id: int, focus_ids=DEFAULT_FOCUS_IDS,
                        focus_names=None) -> DataFrame:
    """All of one advertiser's non-root categories summed by bucket, without a rank filter."""
    names = _names_table(ranked.sparkSession, tree, focus_ids, focus_names)
    r = ranked.where((F.col("advertiser_id") == advertiser_id) & (F.col("parent_id") != 0))
    return (bucketed(r, names, focus_ids).groupBy("bucket_id", "bucket_name")
            .agg(F.sum("impressions").alias("impressions")))


def top_subcategories(top: DataFrame, advertiser_id: int) -> DataFrame:
    """One advertiser's top-k non-root categories with their buckets."""
    r = top.where((F.col("advertiser_id") == advertiser_id) & (F.col("parent_id") != 0))
    return r.select("category_id", "category_name", "parent_id", "parent_name", "bucket_id", "bucket_name",
                    "impressions", "rank")


def category_insights(ranked: DataFrame, tree: DataFrame, focus_ids=DEFAULT_FOCUS_IDS,
                      focus_names=None) -> DataFrame:
    """Full report: bucketed categories, share of known impressions, rank within (advertiser, bucket)."""
    names = _names_table(ranked.sparkSession, tree, focus_ids, focus_names)
    b = bucketed(ranked.where(F.col("advertiser_id").isNotNull()), names, focus_ids)
    totals = b.groupBy("advertiser_id").agg(F.sum("impressions").alias("_total"))
    b = b.join(totals, "advertiser_id", "inner")
    w = Window.partitionBy("advertiser_id", "bucket_id").orderBy(*_rank_order())
    return b.select("advertiser_id", "category_id", "category_name", "parent_id", "parent_name", "bucket_id",
                    "bucket_name", "impressions",
                    half_up_share(F.col("impressions"), F.col("_total")).alias("share"),
                    F.row_number().over(w).cast("int").alias("rank"))


def audience_reach_approx(exposures: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (advertiser, category) from mergeable HLL sketches.

    Repeated exposures are removed per (advertiser, user, affinity text) before
    the explode; small counts come out exact.
    """
    d = exposures.select("advertiser_id", "user_id", "categories").distinct()
    ex = d.select("advertiser_id", "user_id", F.explode(_elements(F.col("categories"))).alias("el"))
    ex = ex.select("advertiser_id", "user_id", _int_of(F.col("el.value")).alias("category_id")) \
           .where(F.col("category_id").isNotNull())
    return (ex.groupBy("advertiser_id", "category_id")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("double").alias("users")))


def category_response(exposures: DataFrame, tree: DataFrame, clicks: DataFrame, served: DataFrame) -> DataFrame:
    """Users exposed and users who clicked, per advertiser and category of the users' interests.

    A user counts once, and has clicked if any click of theirs, on any day, was
    on a flight of the advertiser.
    """
    users = (affinity_explode(exposures).where(F.col("category_id").isNotNull() & F.col("user_id").isNotNull())
             .select("advertiser_id", "category_id", "user_id").distinct())
    owners = served.select("flight_id", F.col("advertiser_id").alias("_advertiser")).distinct()
    clicked = (clicks.where(F.col("user_id").isNotNull()).select("flight_id", F.col("user_id").alias("_user")).distinct()
               .join(owners, "flight_id").select("_advertiser", "_user").distinct())
    j = users.join(clicked, (F.col("advertiser_id").cast("string") == F.col("_advertiser"))
                   & (F.col("user_id").cast("string") == F.col("_user")), "left")
    counts = j.groupBy("advertiser_id", "category_id").agg(
        F.count(F.lit(1)).alias("users"), F.count("_user").alias("clickers"))
    names = tree.select("category_id", F.col("name").alias("category_name"))
    return counts.join(names, "category_id", "left").select(
        "advertiser_id", "category_id", "category_name", "users", "clickers",
        (F.col("clickers") / F.col("users")).alias("response_rate"))


def audience_overlap(exposures: DataFrame, widest: int = 1000) -> DataFrame:
    """Users shared by each two advertisers that share any, and their share of both audiences together.

    Users are kept as bits, 64 neighbouring ids to a number, so two advertisers
    are compared once per block of users instead of once per user.  Blocks with
    over ``widest`` advertisers are split over several tasks.
    """
    seen = exposures.where(F.col("user_id").isNotNull() & F.col("advertiser_id").isNotNull())
    bit = F.expr("shiftleft(1L, CAST(user_id & 63 AS INT))")
    blocks = seen.groupBy("advertiser_id", F.shiftright("user_id", 6).alias("block")).agg(F.bit_or(bit).alias("bits"))
    sizes = blocks.groupBy("advertiser_id").agg(F.sum(F.bit_count("bits")).alias("users"))
    parts = blocks.groupBy("block").agg(F.ceil(F.count("bits") / widest).cast("int").alias("parts")).where("parts > 1")
    split = blocks.join(parts, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = split.withColumn("part", F.pmod(F.xxhash64("advertiser_id"), "parts").cast("int")).drop("parts")
    right = split.select("block", F.col("advertiser_id").alias("other_id"), F.col("bits").alias("other_bits"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    shared = (left.join(right, ["block", "part"]).where((F.col("advertiser_id") < F.col("other_id")) & (both > 0))
              .groupBy("advertiser_id", "other_id").agg(F.sum(both).alias("shared")))
    others = sizes.select(F.col("advertiser_id").alias("other_id"), F.col("users").alias("other_users"))
    return shared.join(sizes, "advertiser_id").join(others, "other_id").select(
        "advertiser_id", "other_id", "shared", "users", "other_users",
        (F.col("shared") / (F.col("users") + F.col("other_users") - F.col("shared"))).alias("overlap"))
