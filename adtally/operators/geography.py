"""Geography: place regions in countries and states, list them, and dissolve postal areas.

Shapes are polygon rings, ``array<struct<x double, y double>>`` with x the
longitude and y the latitude.  A ring closes from its last vertex back to its
first; repeating the first vertex at the end is allowed.

* Locating is a spatial join done as an equi-join: every boundary polygon is
  listed under the grid cells its bounding box covers, every point under its
  own cell, and only the pairs sharing a cell run the exact point-in-polygon
  test.  The test is a ray cast written with ``aggregate`` over the ring, so
  it stays inside generated JVM code.
* Dissolving postal areas into one shape per region name works for polygons
  that tile the plane without overlapping and share their corner vertices
  (postal areas do).  An edge two polygons share is interior and cancels; the
  edges left over are the boundary of the union.  They are chained into rings
  by pointer doubling, one self-join per doubling, so no region's boundary is
  ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Why a region lands in the misses report.
MISSING_LOCATION = "location"
MISSING_COUNTRY = "country"
MISSING_STATE = "state"


def point_in_ring(x: Column, y: Column, ring: Column) -> Column:
    """True when (x, y) lies inside the ring, by counting crossings of a ray toward +x.

    Each edge is taken from its lower to its upper end and covers
    ``low.y <= y < high.y``, so two polygons sharing an edge compute the same
    crossing and a point on that edge falls in exactly one of them.
    """
    n = F.size(ring)

    def flip(inside, i):
        a = ring[i]
        b = ring[(i + 1) % n]
        lo = F.when(a.y <= b.y, a).otherwise(b)
        hi = F.when(a.y <= b.y, b).otherwise(a)
        spans = (lo.y <= y) & (y < hi.y)
        crosses = F.when(spans, x < lo.x + (hi.x - lo.x) * (y - lo.y) / (hi.y - lo.y)).otherwise(F.lit(False))
        return inside != crosses

    return F.when(n >= 3, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(False), flip)).otherwise(F.lit(False))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def boundary_cells(boundaries: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Each boundary polygon once per grid cell its bounding box touches."""
    xs = F.transform("ring", lambda p: p.x)
    ys = F.transform("ring", lambda p: p.y)
    return (boundaries
            .where(F.size("ring") >= 3)
            .withColumn("cx", F.explode(F.sequence(_cell(F.array_min(xs), cell_size),
                                                   _cell(F.array_max(xs), cell_size))))
            .withColumn("cy", F.explode(F.sequence(_cell(F.array_min(ys), cell_size),
                                                   _cell(F.array_max(ys), cell_size))))
            .select("cx", "cy", "country_code", "state", "ring"))


def is_finite(v: Column) -> Column:
    """Whether a coordinate is a number that a place can have."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def locate_regions(regions: DataFrame, boundaries: DataFrame, region_ids=None,
                   cell_size: float = 1.0) -> DataFrame:
    """Country and state of every region's point, NULL where it has no location or no match.

    ``boundaries`` holds one row per polygon with the country code and state
    (NULL for a country without states) it stands for.  Polygons are meant not
    to overlap; if they do, a region takes the smallest (country, state) of
    those holding it.  ``region_ids`` restricts the run to a list of regions.
    ``cell_size`` (degrees) trades polygons listed per cell against points
    tested per polygon.
    """
    r = regions
    if region_ids is not None:
        r = r.where(F.col("region_id").isin(list(region_ids)))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    points = r.select("region_id", "latitude", "longitude", located.alias("located"),
                      F.when(located, _cell(F.col("longitude"), cell_size)).alias("cx"),
                      F.when(located, _cell(F.col("latitude"), cell_size)).alias("cy"))
    cells = boundary_cells(boundaries, cell_size).alias("b")
    p = points.alias("p")
    same_cell = (F.col("p.cx") == F.col("b.cx")) & (F.col("p.cy") == F.col("b.cy"))
    # The exact test runs on the joined candidates, after a plain equi-join on the cell.
    inside = F.col("b.ring").isNotNull() & point_in_ring(F.col("p.longitude"), F.col("p.latitude"), F.col("b.ring"))
    hit = F.when(inside, F.struct(F.col("b.country_code").alias("country_code"), F.col("b.state").alias("state")))
    candidates = p.join(cells, same_cell, "left").select(
        F.col("p.region_id").alias("region_id"), F.col("p.latitude").alias("latitude"),
        F.col("p.longitude").alias("longitude"), F.col("p.located").alias("located"), hit.alias("hit"))
    return (candidates.groupBy("region_id", "latitude", "longitude", "located")
            .agg(F.min("hit").alias("place"))
            .select("region_id", "latitude", "longitude", "located",
                    F.col("place.country_code").alias("country_code"), F.col("place.state").alias("state")))


#: Cells have a side of 2 ** -level degrees; outlines beyond these sizes use the nearest level.
COARSEST, FINEST = -9, 20
_FARTHEST = 1e6  # places beyond it share its cells


def _cell_at(v: Column, level: Column) -> Column:
    return F.floor(F.greatest(F.least(v, F.lit(_FARTHEST)), F.lit(-_FARTHEST)) * F.pow(F.lit(2.0), level)).cast("long")


def outline_cells(outlines: DataFrame) -> DataFrame:
    """Each outline once per grid cell it can touch, on the grid whose cells are just larger than the outline.

    An outline of any size so takes one to four cells, and a small one shares
    its cells only with places nearby.  Rings under three corners or with a
    corner that is not finite are left out.
    """
    o = outlines.where((F.size("ring") >= 3) & F.forall("ring", lambda p: is_finite(p.x) & is_finite(p.y)))
    xs, ys = F.transform("ring", lambda p: p.x), F.transform("ring", lambda p: p.y)
    o = o.select("*", F.array_min(xs).alias("_low_x"), F.array_max(xs).alias("_high_x"),
                 F.array_min(ys).alias("_low_y"), F.array_max(ys).alias("_high_y"))
    side = F.greatest(F.col("_high_x") - F.col("_low_x"), F.col("_high_y") - F.col("_low_y"), F.lit(2.0 ** -FINEST))
    o = o.withColumn("level", F.greatest(F.floor(-F.log2(side)).cast("int"), F.lit(COARSEST)))
    for axis in ("x", "y"):
        o = o.withColumn(f"c{axis}", F.explode(F.sequence(_cell_at(F.col(f"_low_{axis}"), F.col("level")),
                                                          _cell_at(F.col(f"_high_{axis}"), F.col("level")))))
    return o.drop("_low_x", "_high_x", "_low_y", "_high_y")


def map_regions(features: DataFrame) -> DataFrame:
    """Country and state of every region of a map, in lower case, and what it misses.

    ``features`` holds regions with the point that stands for them and
    boundaries with their outlines, which may be concave and may overlap: the
    smallest feature_id among those holding the point counts.  A region without
    a usable point misses its location, any other can miss country and state.
    """
    regions = features.where(F.col("kind") == "region").select(
        F.col("feature_id").alias("region_id"), F.col("longitude").alias("x"), F.col("latitude").alias("y"),
        (is_finite(F.col("longitude")) & is_finite(F.col("latitude"))).alias("located"))
    cells = outline_cells(features.where(F.col("kind") == "boundary").select("feature_id", "country_code", "state", "ring"))
    # A point looks into its cell on each grid in use; there are at most a few dozen grids.
    grids = F.broadcast(cells.select("level").distinct())
    points = regions.where("located").join(grids)
    points = points.select("region_id", "x", "y", "level", _cell_at(F.col("x"), F.col("level")).alias("cx"),
                           _cell_at(F.col("y"), F.col("level")).alias("cy"))
    hits = points.join(cells, ["level", "cx", "cy"]).where(point_in_ring(F.col("x"), F.col("y"), F.col("ring")))
    place = hits.groupBy("region_id").agg(F.min(F.struct("feature_id", "country_code", "state")).alias("place"))
    r = regions.join(place, "region_id", "left").select(
        "region_id", "located", F.lower("place.country_code").alias("country"), F.lower("place.state").alias("state"))
    misses = F.when(~F.col("located"), F.array(F.lit(MISSING_LOCATION))).otherwise(F.array_compact(F.array(
        F.when(F.col("country").isNull(), F.lit(MISSING_COUNTRY)), F.when(F.col("state").isNull(), F.lit(MISSING_STATE)))))
    return r.select("region_id", "country", "state", misses.alias("misses"))


def regions_by_country(located: DataFrame) -> DataFrame:
    """Lower-cased country code and region id, one row per region, ids ascending within a country.

    One row per region (not one list per country) keeps a country with
    millions of regions from becoming one oversized row.
    """
    return (located.where(F.col("country_code").isNotNull())
            .select(F.lower("country_code").alias("country_code"), "region_id")
            .orderBy("country_code", "region_id"))


def regions_by_state(located: DataFrame, by_country: bool = False) -> DataFrame:
    """Lower-cased state code and region id, ids ascending within a state.

    State codes repeat across countries (two countries can both have ``nt``);
    by default they are listed together, as one code.  ``by_country=True``
    keys the list by country and state instead.
    """
    keys = ["country_code", "state"] if by_country else ["state"]
    return (located.where(F.col("state").isNotNull())
            .select(*[F.lower(k).alias(k) for k in keys], "region_id")
            .orderBy(*keys, "region_id"))


def region_misses(located: DataFrame) -> DataFrame:
    """Regions with no location, no country or no state, one row per region and missing part.

    A region with no location is reported for that alone; a located region
    can miss both its country and its state.
    """
    no_location = ~F.col("located")
    reasons = F.array_compact(F.array(
        F.when(no_location, F.lit(MISSING_LOCATION)),
        F.when(~no_location & F.col("country_code").isNull(), F.lit(MISSING_COUNTRY)),
        F.when(~no_location & F.col("state").isNull(), F.lit(MISSING_STATE))))
    return located.select("region_id", F.explode(reasons).alias("missing"))


def region_postal_areas(regions: DataFrame, region_places: DataFrame, places: DataFrame,
                        postal_shapes: DataFrame, parent_id=None, country: str = "US",
                        category: str = "zipcode") -> DataFrame:
    """Postal-code polygons of the child regions of one parent region, or of every parent.

    A region is linked to places; places of the given category and country
    name a postal code, whose polygon is looked up by that name.
    """
    r = regions.where(F.col("parent_id").isNotNull())
    if parent_id is not None:
        r = r.where(F.col("parent_id") == parent_id)
    pl = places.where((F.col("category") == category) & (F.col("country_code") == country))
    return (r.select("region_id", F.col("name").alias("region_name"), "parent_id")
            .join(region_places.select("region_id", "place_id"), "region_id")
            .join(pl.select("place_id", F.col("name").alias("postal_code")), "place_id")
            .join(postal_shapes.select("postal_code", "ring"), "postal_code")
            .select("parent_id", "region_id", "region_name", "postal_code", "ring"))


def _snap(ring: Column, precision: float) -> Column:
    def pt(p):
        return F.struct(F.round(p.x / F.lit(precision)).cast("long").alias("x"),
                        F.round(p.y / F.lit(precision)).cast("long").alias("y"))
    return F.transform(ring, pt)


def _twice_area(ring: Column) -> Column:
    """Twice the signed area of an integer ring (positive when counter-clockwise)."""
    n = F.size(ring)
    return F.aggregate(
        F.sequence(F.lit(0), n - 1), F.lit(0).cast("long"),
        lambda acc, i: acc + ring[i].x * ring[(i + 1) % n].y
        - ring[(i + 1) % n].x * ring[i].y)


def _rotate_to_smallest(ring: Column) -> Column:
    """The same ring, started at its smallest vertex, so equal polygons compare equal."""
    start = F.array_position(ring, F.array_min(ring)).cast("int")
    return F.concat(F.slice(ring, start, F.size(ring) - start + 1), F.slice(ring, F.lit(1), start - 1))


def boundary_edges(areas: DataFrame, precision: float = 1e-6) -> DataFrame:
    """Directed edges on the boundary of the union of each region name's polygons.

    Vertices are snapped to a grid of ``precision`` degrees.  Repeated
    vertices, degenerate rings and duplicate polygons are dropped.  Every
    polygon is turned counter-clockwise, so an edge shared by two neighbours
    appears once in each direction and cancels; the remaining edges keep the
    union's interior on their left (holes run clockwise).
    """
    # A list of the ring alone: each step gets the ring as the step before left it.  As columns of their own the steps would
    # be merged into one expression that computes the earlier ones again for every vertex of every later one.
    ring = F.array(_snap(F.col("ring"), precision))
    ring = F.transform(ring, lambda r: F.filter(r, lambda p, i: F.when(i == 0, F.lit(True)).otherwise(p != r[i - 1])))
    ring = F.transform(ring, lambda r: F.when((F.size(r) > 1) & (r[0] == F.element_at(r, -1)),
                                              F.slice(r, F.lit(1), F.size(r) - 1)).otherwise(r))
    ring = F.filter(F.filter(ring, lambda r: F.size(r) >= 3), lambda r: _twice_area(r) != 0)
    ring = F.transform(ring, lambda r: F.when(_twice_area(r) < 0, F.reverse(r)).otherwise(r))
    rings = (areas.select("region_name", F.explode(F.transform(ring, _rotate_to_smallest)).alias("ring"))
             .dropDuplicates(["region_name", "ring"]))
    n = F.size("ring")
    edges = rings.select("region_name", F.explode(F.transform(
        "ring", lambda p, i: F.struct(p.alias("a"), F.col("ring")[(i + 1) % n].alias("b")))).alias("e"))
    a, b = F.col("e.a"), F.col("e.b")
    lo, hi = F.least(a, b), F.greatest(a, b)
    net = (edges.groupBy("region_name", lo.alias("lo"), hi.alias("hi"))
           .agg(F.sum(F.when(a == lo, 1).otherwise(-1)).alias("net"))
           .where(F.col("net") != 0))
    fwd = F.col("net") > 0
    return net.select("region_name",
                      F.when(fwd, F.col("lo")).otherwise(F.col("hi")).alias("a"),
                      F.when(fwd, F.col("hi")).otherwise(F.col("lo")).alias("b"))


def _successors(edges: DataFrame) -> DataFrame:
    """The next boundary edge of every edge: at its end vertex, the outgoing edge turning furthest left.

    Most vertices have one edge in and one out.  Where two polygons touch only
    at a corner, the leftmost turn keeps their rings apart.
    """
    i = edges.select("region_name", F.col("a").alias("a"), F.col("b").alias("v"))
    o = edges.select(F.col("region_name").alias("o_name"), F.col("a").alias("o_v"), F.col("b").alias("w"))
    pairs = i.join(o, (F.col("region_name") == F.col("o_name")) & (F.col("v") == F.col("o_v")), "left")
    dx1, dy1 = (F.col("v.x") - F.col("a.x")).cast("double"), (F.col("v.y") - F.col("a.y")).cast("double")
    dx2, dy2 = (F.col("w.x") - F.col("v.x")).cast("double"), (F.col("w.y") - F.col("v.y")).cast("double")
    turn = F.atan2(dx1 * dy2 - dy1 * dx2, dx1 * dx2 + dy1 * dy2)
    return (pairs.groupBy("region_name", "a", "v")
            .agg(F.max_by(F.col("w"), turn).alias("w"))
            .select("region_name", F.struct(F.col("a").alias("a"), F.col("v").alias("b")).alias("edge"),
                    F.when(F.col("w").isNotNull(), F.struct(F.col("v").alias("a"), F.col("w").alias("b")))
                    .alias("next")))


def _cut(df: DataFrame) -> DataFrame:
    """Write the edges or one doubling round to the shared checkpoint folder, cutting their lineage."""
    return df.checkpoint(eager=True)


def chain_rings(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Order each ring's edges: ring key (its smallest edge) and position from that edge.

    Pointer doubling: after k rounds every edge knows the smallest edge among
    the next 2^k edges of its ring and how far ahead it lies.  An edge's
    window is complete once it has wrapped around its ring (both halves share
    their smallest edge), once the half ahead is complete, or at the end of an
    open chain; rounds stop when every window is complete, about
    log2(longest ring) + 1 self-joins, however many edges a region name has.
    Each round is checkpointed to the session's checkpoint folder, so a lost
    executor recomputes one round, not the whole chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    succ = _successors(_cut(edges))  # stored first: both sides of the join of successors read them
    state = _cut(succ.select("region_name", "edge", "next", F.col("edge").alias("lab"),
                             F.lit(0).cast("long").alias("off"), F.lit(False).alias("full")))
    span = 1
    for _ in range(max_rounds):
        ahead = state.select(F.col("region_name").alias("n_name"), F.col("edge").alias("n_edge"),
                             F.col("next").alias("n_next"), F.col("lab").alias("n_lab"),
                             F.col("off").alias("n_off"), F.col("full").alias("n_full"))
        joined = state.join(ahead, (F.col("region_name") == F.col("n_name")) & (F.col("next") == F.col("n_edge")),
                            "left")
        mine = F.struct(F.col("lab").alias("lab"), F.col("off").alias("off"))
        theirs = F.struct(F.col("n_lab").alias("lab"), (F.col("n_off") + F.lit(span)).alias("off"))
        at_end = F.col("n_edge").isNull()
        best = F.when(at_end, mine).otherwise(F.least(mine, theirs))
        full = F.col("full") | at_end | F.coalesce(F.col("n_full") | (F.col("n_lab") == F.col("lab")), F.lit(False))
        state = _cut(joined.select("region_name", "edge",
                                   F.when(at_end, F.col("next")).otherwise(F.col("n_next")).alias("next"),
                                   best.lab.alias("lab"), best.off.alias("off"), full.alias("full")))
        span *= 2
        if state.where(~F.col("full")).isEmpty():
            break
    else:
        raise RuntimeError(f"rings not closed after {max_rounds} doubling rounds")
    sizes = state.groupBy("region_name", "lab").agg(F.count(F.lit(1)).alias("ring_edges"))
    return (state.join(sizes, ["region_name", "lab"])
            .select("region_name", "lab", "edge", "ring_edges",
                    ((F.col("ring_edges") - F.col("off")) % F.col("ring_edges")).alias("position")))


def dissolve_regions(areas: DataFrame, precision: float = 1e-6) -> DataFrame:
    """The union of each region name's postal polygons, as one row per ring vertex.

    Columns: ``region_name``; ``ring`` (a key naming the ring by its smallest
    edge in grid units); ``kind`` (``outer`` or ``hole``); ``vertex_no`` from
    1 in boundary order, counter-clockwise around outer rings; ``x`` and
    ``y``; ``ring_area`` (square degrees, negative for holes).  Reading the
    rows of one ring by ``vertex_no`` gives a closed polygon ring.
    """
    chained = chain_rings(boundary_edges(areas, precision))
    ax, ay = F.col("edge.a.x"), F.col("edge.a.y")
    bx, by = F.col("edge.b.x"), F.col("edge.b.y")
    area2 = F.sum((ax * by - bx * ay).cast("decimal(38,0)")).alias("area2")
    rings = chained.groupBy("region_name", "lab").agg(area2)
    key = F.format_string("%d:%d>%d:%d", F.col("lab.a.x"), F.col("lab.a.y"), F.col("lab.b.x"), F.col("lab.b.y"))
    units = F.lit(float(round(1 / precision)))
    return (chained.join(rings, ["region_name", "lab"])
            .select("region_name", key.alias("ring"),
                    F.when(F.col("area2") > 0, F.lit("outer")).otherwise(F.lit("hole")).alias("kind"),
                    (F.col("position") + 1).alias("vertex_no"),
                    (ax / units).alias("x"), (ay / units).alias("y"),
                    (F.col("area2").cast("double") / 2 / units / units).alias("ring_area")))


def dissolved_area(areas: DataFrame, precision: float = 1e-6) -> DataFrame:
    """Area (square degrees), perimeter (degrees) and boundary edge count of each region name's union.

    Summed straight from the boundary edges, without chaining rings.
    """
    e = boundary_edges(areas, precision)
    ax, ay, bx, by = F.col("a.x"), F.col("a.y"), F.col("b.x"), F.col("b.y")
    units = F.lit(float(round(1 / precision)))
    length = F.sqrt(((bx - ax).cast("double")) ** 2 + ((by - ay).cast("double")) ** 2)
    return (e.groupBy("region_name")
            .agg(F.sum((ax * by - bx * ay).cast("decimal(38,0)")).alias("area2"),
                 F.sum(length).alias("length"), F.count(F.lit(1)).alias("boundary_edges"))
            .select("region_name", (F.col("area2").cast("double") / 2 / units / units).alias("area"),
                    (F.col("length") / units).alias("perimeter"), "boundary_edges"))
