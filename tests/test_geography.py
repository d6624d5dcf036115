"""Geography operators against brute-force versions on small hand-built shapes."""

import math
import random

import pytest
from helpers import table
from pyspark.sql import Row
from pyspark.sql import functions as F

from adtally.operators import geography as G
from adtally.sources.tables import SCHEMAS


def ring(*pts):
    return [Row(x=float(x), y=float(y)) for x, y in pts]


def square(x, y, s=1.0, clockwise=False, closed=False):
    pts = [(x, y), (x + s, y), (x + s, y + s), (x, y + s)]
    if clockwise:
        pts = pts[::-1]
    if closed:
        pts = pts + [pts[0]]
    return ring(*pts)


BOUNDARIES = [
    ("AA", "s", ring((0, 0), (10, 0), (10, 10))),
    ("AA", "n", ring((0, 0), (10, 10), (0, 10))),
    ("BB", None, square(10, 0, 10, clockwise=True)),
    ("CC", "nt", square(0, 10, 10, closed=True)),
    ("DD", "NT", square(10, 10, 10)),
    (None, "zz", square(20, 0, 5)),      # a state that names no country
]


def brute_inside(px, py, pts):
    inside = False
    n = len(pts)
    for i in range(n):
        a, b = pts[i], pts[(i + 1) % n]
        lo, hi = (a, b) if a.y <= b.y else (b, a)
        if lo.y <= py < hi.y and px < lo.x + (hi.x - lo.x) * (py - lo.y) / (hi.y - lo.y):
            inside = not inside
    return inside


def brute_locate(regions):
    out = {}
    for rid, lat, lon in regions:
        if lat is None or lon is None:
            out[rid] = (False, None, None)
            continue
        hits = sorted((c or "", s or "", c, s) for c, s, pts in BOUNDARIES if brute_inside(lon, lat, pts))
        out[rid] = (True, hits[0][2], hits[0][3]) if hits else (True, None, None)
    return out


def regions_df(spark, rows):
    return spark.createDataFrame([(rid, f"r{rid}", 1, lat, lon) for rid, lat, lon in rows], SCHEMAS["regions"])


@pytest.fixture(scope="module")
def located_case(spark):
    rng = random.Random(7)
    rows = [(1, 5.0, 8.0), (2, 8.0, 5.0), (3, 5.0, 10.0), (4, 5.0, 5.0), (5, 5.0, 30.0),
            (6, None, 3.0), (7, 15.0, 15.0), (8, 10.0, 10.0), (9, 0.0, 0.0), (10, 15.0, 5.0)]
    rows += [(100 + i, round(rng.uniform(-2, 22), 3), round(rng.uniform(-2, 22), 3)) for i in range(300)]
    regions = regions_df(spark, rows)
    boundaries = spark.createDataFrame(BOUNDARIES, SCHEMAS["boundaries"])
    located = G.locate_regions(regions, boundaries, cell_size=3.0)
    return rows, located


def test_locate_matches_brute_force(located_case):
    rows, located = located_case
    got = {r.region_id: (r.located, r.country_code, r.state) for r in located.collect()}
    assert got == brute_locate(rows)


def test_point_on_shared_border_falls_in_one_polygon(located_case):
    _, located = located_case
    got = {r.region_id: (r.country_code, r.state) for r in located.where("region_id in (3, 4, 8)").collect()}
    assert got[3] == ("BB", None)        # on the AA/BB border: the polygon to its right
    assert got[4][0] == "AA"              # on the diagonal between the two states
    assert len(got) == 3


def test_locate_subset(spark, located_case):
    rows, _ = located_case
    boundaries = spark.createDataFrame(BOUNDARIES, SCHEMAS["boundaries"])
    sub = G.locate_regions(regions_df(spark, rows), boundaries, region_ids=[1, 2, 6])
    assert sorted(r.region_id for r in sub.collect()) == [1, 2, 6]


def test_lists_and_misses(located_case):
    rows, located = located_case
    expect = brute_locate(rows)
    by_country = [tuple(r) for r in G.regions_by_country(located).collect()]
    assert by_country == sorted((c.lower(), rid) for rid, (_, c, s) in expect.items() if c is not None)
    by_state = [tuple(r) for r in G.regions_by_state(located).collect()]
    assert by_state == sorted((s.lower(), rid) for rid, (_, c, s) in expect.items() if s is not None)
    # "nt" and "NT" belong to two countries: one code, unless keyed by country.
    assert {s for s, _ in by_state} >= {"nt"}
    keyed = {(c, s) for c, s, _ in G.regions_by_state(located, by_country=True).collect()}
    assert {("cc", "nt"), ("dd", "nt")} <= keyed
    misses = sorted(tuple(r) for r in G.region_misses(located).collect())
    want = []
    for rid, (loc, c, s) in expect.items():
        if not loc:
            want.append((rid, "location"))
            continue
        if c is None:
            want.append((rid, "country"))
        if s is None:
            want.append((rid, "state"))
    assert misses == sorted(want)
    assert (6, "location") in misses and (5, "country") in misses and (5, "state") in misses
    stateless = {rid for rid, (_, c, s) in expect.items() if c is None and s == "zz"}
    assert stateless and all((rid, "country") in misses for rid in stateless)
    assert stateless <= {rid for s, rid in by_state if s == "zz"}


def test_region_postal_areas(spark):
    regions = spark.createDataFrame([(1, "north", 5, 0.0, 0.0), (2, "south", 5, 0.0, 0.0), (3, "east", 6, 0.0, 0.0),
                                     (4, "root", None, 0.0, 0.0)], SCHEMAS["regions"])
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, 10), (4, 10), (2, 13)], SCHEMAS["region_places"])
    places = spark.createDataFrame([(10, "10001", "zipcode", "US"), (11, "Springfield", "city", "US"),
                                    (12, "10002", "zipcode", "US"), (13, "A1B", "zipcode", "CA")],
                                   SCHEMAS["places"])
    shapes = spark.createDataFrame([("10001", square(0, 0)), ("10002", square(1, 0)), ("A1B", square(2, 0))],
                                   SCHEMAS["postal_shapes"])
    one = G.region_postal_areas(regions, links, places, shapes, parent_id=5)
    assert sorted((r.region_id, r.postal_code) for r in one.collect()) == [(1, "10001"), (2, "10002")]
    every = G.region_postal_areas(regions, links, places, shapes)
    assert sorted((r.region_id, r.postal_code) for r in every.collect()) == [(1, "10001"), (2, "10002"),
                                                                            (3, "10001")]


def brute_union(cells):
    """Area and boundary unit edges of a set of unit grid cells."""
    count = {}
    for cx, cy in set(cells):
        for e in [((cx, cy), (cx + 1, cy)), ((cx + 1, cy), (cx + 1, cy + 1)),
                  ((cx, cy + 1), (cx + 1, cy + 1)), ((cx, cy), (cx, cy + 1))]:
            count[e] = count.get(e, 0) + 1
    return len(set(cells)), {e for e, c in count.items() if c == 1}


def areas_df(spark, named_cells, size=0.05):
    rows = []
    for name, cells in named_cells.items():
        for i, (cx, cy) in enumerate(cells):
            rows.append((name, square(cx * size, cy * size, size, clockwise=i % 2 == 1, closed=i % 3 == 0)))
    return spark.createDataFrame(rows, "region_name string, ring array<struct<x:double,y:double>>")


def check_dissolve(spark, named_cells, size=0.05):
    areas = areas_df(spark, named_cells, size)
    summary = {r.region_name: r for r in G.dissolved_area(areas).collect()}
    verts = G.dissolve_regions(areas).collect()
    for name, cells in named_cells.items():
        area, edges = brute_union(cells)
        s = summary[name]
        assert s.area == pytest.approx(area * size * size)
        assert s.perimeter == pytest.approx(len(edges) * size)
        assert s.boundary_edges == len(edges)
        mine = [v for v in verts if v.region_name == name]
        rings = {}
        for v in mine:
            rings.setdefault(v.ring, []).append(v)
        total = 0.0
        seen = set()
        for key, vs in rings.items():
            vs.sort(key=lambda v: v.vertex_no)
            assert [v.vertex_no for v in vs] == list(range(1, len(vs) + 1))
            pts = [(round(v.x / size), round(v.y / size)) for v in vs]
            a2 = sum(pts[i][0] * pts[(i + 1) % len(pts)][1] - pts[(i + 1) % len(pts)][0] * pts[i][1]
                     for i in range(len(pts)))
            assert vs[0].ring_area == pytest.approx(a2 / 2 * size * size)
            assert vs[0].kind == ("outer" if a2 > 0 else "hole")
            total += a2 / 2
            for i in range(len(pts)):
                a, b = pts[i], pts[(i + 1) % len(pts)]
                seen.add((min(a, b), max(a, b)))
        assert total == pytest.approx(area)
        assert seen == edges
    return verts


def test_dissolve_block_hole_and_corner(spark):
    verts = check_dissolve(spark, {
        "block": [(0, 0), (1, 0), (0, 1), (1, 1), (1, 1)],                       # duplicate tile
        "donut": [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)],
        "corner": [(10, 10), (11, 11)],
    })
    kinds = {}
    for v in verts:
        kinds.setdefault(v.region_name, set()).add((v.ring, v.kind))
    assert sorted(k for _, k in kinds["donut"]) == ["hole", "outer"]
    assert [k for _, k in kinds["block"]] == ["outer"]
    assert sorted(k for _, k in kinds["corner"]) == ["outer", "outer"]


def test_dissolve_random_cells(spark):
    rng = random.Random(11)
    named = {f"n{i}": [(rng.randrange(7), rng.randrange(7)) for _ in range(rng.randrange(1, 30))] for i in range(6)}
    check_dissolve(spark, named)


def many_corners(spark, n=400):
    """An area with n corners: too many for work that grows with a high power of them."""
    pts = [(round(math.cos(2 * math.pi * i / n), 6), round(math.sin(2 * math.pi * i / n), 6)) for i in range(n)]
    areas = spark.createDataFrame([("round", ring(*pts[::-1]))], "region_name string, ring array<struct<x:double,y:double>>")
    return areas, sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(pts, pts[1:] + pts[:1])) / 2


def test_area_snaps_each_corner_once(spark):
    areas, area = many_corners(spark)
    dissolved = G.dissolved_area(areas)
    assert dissolved._jdf.queryExecution().optimizedPlan().toString().count("round(") == 2  # x and y
    found = dissolved.collect()
    assert [(r.region_name, r.boundary_edges) for r in found] == [("round", 400)]
    assert found[0].area == pytest.approx(area)


def test_dissolve_ring_with_many_corners(spark):
    areas, area = many_corners(spark)
    assert G.boundary_edges(areas)._jdf.queryExecution().optimizedPlan().toString().count("round(") == 2  # x and y
    verts = G.dissolve_regions(areas).collect()
    assert sorted(v.vertex_no for v in verts) == list(range(1, 401))
    assert {v.kind for v in verts} == {"outer"} and verts[0].ring_area == pytest.approx(area)


def test_dissolve_reads_each_area_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(name):
        read.add(1)
        return name
    areas = areas_df(spark, {"block": [(0, 0), (1, 0), (1, 1)]})
    verts = G.dissolve_regions(areas.withColumn("region_name", noted("region_name"))).collect()
    assert len(verts) == 8 and read.value == 3


def test_locate_is_an_equi_join(spark, located_case):
    _, located = located_case
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_folder_jobs_read_declared_tables(spark, scratch, located_case):
    import os

    from adtally.plans import geography_reports as GR
    rows, _ = located_case
    regions_df(spark, rows).write.parquet(os.path.join(scratch, "regions.parquet"))
    places = [dict(feature_id=r["region_id"], kind="region", latitude=r["latitude"], longitude=r["longitude"])
              for r in map(Row.asDict, regions_df(spark, rows).collect())]
    outlines = [dict(r.asDict(), feature_id=10_000 + i, kind="boundary")
                for i, r in enumerate(spark.createDataFrame(BOUNDARIES, SCHEMAS["boundaries"]).collect())]
    table(spark, "map_features", places + outlines).write.parquet(os.path.join(scratch, "map_features.parquet"))
    spark.createDataFrame([(1, 10), (2, 10), (2, 11)], SCHEMAS["region_places"]) \
        .write.parquet(os.path.join(scratch, "region_places.parquet"))
    spark.createDataFrame([(10, "10001", "zipcode", "US"), (11, "10002", "zipcode", "US")], SCHEMAS["places"]) \
        .write.parquet(os.path.join(scratch, "places.parquet"))
    spark.createDataFrame([("10001", square(0, 0)), ("10002", square(1, 0, clockwise=True))],
                          SCHEMAS["postal_shapes"]).write.parquet(os.path.join(scratch, "postal_shapes.parquet"))
    expect = brute_locate(rows)
    got = {r.region_id: (r.located, r.country_code, r.state) for r in GR.locate_regions(spark, scratch).collect()}
    assert got == expect
    assert GR.region_misses(spark, scratch).count() == sum(
        1 if not loc else (c is None) + (s is None) for loc, c, s in expect.values())
    out = os.path.join(scratch, "dissolved")
    stored = GR.dissolve_regions(spark, scratch, parent_id=1, out_path=out)
    # Region names are r1 and r2: r1 has one tile, r2 two side by side.
    rings = {(r.region_name, r.ring): r.ring_area for r in stored.collect()}
    assert sorted(round(a, 9) for a in rings.values()) == [1.0, 2.0]
    areas = {r.region_name: r.area for r in GR.dissolved_area(spark, scratch, parent_id=1).collect()}
    assert areas == {"r1": pytest.approx(1.0), "r2": pytest.approx(2.0)}
