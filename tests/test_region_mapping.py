"""Regions placed by their point, against testing every outline; the map is made up for the tests."""

import math
import os
import random

from helpers import data_root, table

from adtally.operators.geography import map_regions, outline_cells
from adtally.plans.geography_reports import locate_regions, region_mapping_run


def holds(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay):
            inside = not inside
    return inside


def expected(features):
    outlines = sorted((f["feature_id"], f["ring"], f.get("country_code"), f.get("state")) for f in features if f["kind"] == "boundary" and len(f["ring"] or []) >= 3)
    out = {}
    for f in features:
        if f["kind"] == "region":
            x, y = f.get("longitude"), f.get("latitude")
            if x is None or y is None or not math.isfinite(x) or not math.isfinite(y):
                out[f["feature_id"]] = (None, None, ["location"])
                continue
            place = next(((c, s) for _, ring, c, s in outlines if holds(ring, x, y)), (None, None))
            place = tuple(v and v.lower() for v in place)
            out[f["feature_id"]] = (*place, [name for name, v in zip(("country", "state"), place) if v is None])
    return out


def star(rng, x, y, size):
    """A concave outline around a point."""
    return [(x + size * r * math.cos(a), y + size * r * math.sin(a)) for a, r in ((k * math.pi / 5, rng.uniform(0.2, 1)) for k in range(10))]


def test_concave_and_overlapping_outlines_of_all_sizes(spark):
    rng = random.Random(4)
    features = [dict(feature_id=i, kind="boundary", country_code=rng.choice(["US", "CA"]), state=rng.choice(["NT", "Wa", None]),
                     ring=star(rng, rng.uniform(-170, 170), rng.uniform(-80, 80), 10 ** rng.uniform(-3, 2))) for i in range(150)]
    inside = [rng.choice(f["ring"]) for f in features for _ in range(3)]
    features += [dict(feature_id=1000 + i, kind="region", longitude=x + rng.gauss(0, 1e-3), latitude=y + rng.gauss(0, 0.1)) for i, (x, y) in enumerate(inside)]
    features += [dict(feature_id=2000 + i, kind="region", longitude=x, latitude=y) for i, (x, y) in enumerate([(None, 1.0), (math.nan, 1.0), (1.0, math.inf), (1e300, -1e300), (500.0, 0.0)])]
    features += [dict(feature_id=-1, kind="boundary", ring=None), dict(feature_id=-2, kind="boundary", ring=[(-999.0, 0.0), (999.0, 0.0)])]
    got = {r.region_id: (r.country, r.state, r.misses) for r in map_regions(table(spark, "map_features", features)).collect()}
    want = expected(features)
    assert got == want and len({v[:2] for v in want.values()}) > 4


def test_every_outline_takes_few_cells(spark):
    rng = random.Random(1)
    features = [dict(feature_id=i, kind="boundary", ring=star(rng, 0.0, 0.0, 10 ** rng.uniform(-8, 2))) for i in range(60)]
    assert outline_cells(table(spark, "map_features", features)).groupBy("feature_id").count().where("count > 4").count() == 0


def test_stored_map_and_its_lists(spark, scratch):
    tables = os.path.join(data_root(), "odd")
    mapped = {r.region_id: (r.country, r.state, r.misses) for r in region_mapping_run(spark, tables, f"{scratch}/map").collect()}
    features = [r.asDict(recursive=True) for r in spark.read.parquet(f"{tables}/map_features.parquet").collect()]
    assert mapped == expected([f | {"ring": [(p["x"], p["y"]) for p in f["ring"]] if f["ring"] else None} for f in features])
    by_state = [tuple(r) for r in spark.read.parquet(f"{scratch}/map/by_state").collect()]
    assert sorted(by_state) == sorted((v[1], i) for i, v in mapped.items() if v[1])
    misses = [tuple(r) for r in spark.read.parquet(f"{scratch}/map/misses").collect()]
    assert sorted(misses) == sorted((m, i) for i, v in mapped.items() for m in v[2])


def test_regions_beside_their_points_lie_in_the_mapped_states(spark, scratch):
    tables = f"{data_root()}/sf0.001"
    mapped = {r.region_id: (r.country, r.state) for r in region_mapping_run(spark, tables, f"{scratch}/map").collect()}
    lower = lambda code: code and code.lower()
    assert {r.region_id: (lower(r.country_code), lower(r.state)) for r in locate_regions(spark, tables).collect()} == mapped
