"""Audience report edge cases."""

from helpers import table

from adtally.operators import audience as A


def test_only_non_empty_arrays_explode_with_one_based_positions(spark):
    rows = [{"date_key": "d", "advertiser_id": 1, "flight_id": 1, "user_id": u, "categories": c}
            for u, c in [(1, "{}"), (2, "[]"), (3, None), (4, '[{"value": 3, "percent": 0.5}, {"value": "9"}]'),
                         (5, "not json")]]
    out = A.affinity_explode(table(spark, "audience_exposures", rows)).orderBy("position").collect()
    assert [(r.user_id, r.position, r.category_id, r.percent) for r in out] == [(4, 1, 3, 0.5), (4, 2, 9, None)]


def test_share_rounds_half_up_over_all_categories(spark):
    counts = spark.createDataFrame([(1, 2, 23), (1, 3, 9), (1, 4, 6), (1, 99, 30), (1, None, 6)],
                                   "advertiser_id bigint, category_id int, impressions bigint")
    got = {r.category_id: str(r.share) for r in A.focus_category_share(counts).collect()}
    assert got == {2: "0.31", 3: "0.12", 4: "0.08"}


def test_child_totals_have_no_rank_filter(spark):
    tree = spark.createDataFrame([(2, "Root Two", 0)] + [(10 + i, f"Leaf {i}", 2) for i in range(6)],
                                 "category_id int, name string, parent_id int")
    counts = spark.createDataFrame([(7, 10 + i, n) for i, n in enumerate([2, 2, 1, 1, 1, 1])],
                                   "advertiser_id bigint, category_id int, impressions bigint")
    ranked = A.category_rank(counts, tree)
    child = A.child_bucket_totals(ranked, tree, 7).collect()
    assert [(r.bucket_id, r.bucket_name, r.impressions) for r in child] == [(2, "Root Two", 8)]
    top = A.top_subcategories(A.top_categories_bucketed(ranked, tree), 7).collect()
    assert len(top) == 5 and sum(r.impressions for r in top) == 7


def test_unused_categories_appear_once_with_null_advertiser(spark):
    tree = spark.createDataFrame([(1, "Root", 0), (2, "Used", 1), (3, "Unused", 1)],
                                 "category_id int, name string, parent_id int")
    counts = spark.createDataFrame([(5, 2, 4), (5, 77, 1)], "advertiser_id bigint, category_id int, impressions bigint")
    rows = {r.category_name: r for r in A.category_rank(counts, tree).collect()}
    assert rows["Unused"].advertiser_id is None and rows["Unused"].category_id is None
    assert rows["Root"].parent_name == "Root" and rows["Used"].parent_name == "Root"
    assert len(rows) == 3


def test_overlap_counts_shared_users_once_also_in_wide_blocks(spark):
    audiences = {1: {-1, 0, 63, 64, 2**62}, 2: {-1, 63, 64}, 3: {64}, 4: {5000}, 5: {0, 63, -1, 64, 2**62}}  # made up for the test
    rows = [{"date_key": d, "advertiser_id": a, "flight_id": 1, "user_id": u} for a, users in audiences.items() for u in users for d in "xy"]
    want = {(a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
            for a, x in audiences.items() for b, y in audiences.items() if a < b and x & y}
    for widest in (1000, 1):
        assert {tuple(r) for r in A.audience_overlap(table(spark, "audience_exposures", rows), widest).collect()} == want
