"""Outlines of unions of polygons that overlap, touch along part of an edge, or cross themselves.

Edges are cut wherever another edge of the same region crosses, touches or covers
part of them.  Of the pieces, those with covered ground on exactly one side bound
the union; ``geography.chain_rings`` puts them in order.  Every step is a join on
grid cells or an aggregate, so a region with very many areas is spread over many
tasks.

Corners lie on a grid of ``1 / UNITS`` degrees (about 3 cm), on which all tests of
direction are exact; points where edges cross move to the nearest grid point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .geography import chain_rings, outline_cells, point_in_ring

UNITS = 1 << 22
_ASIDE = 2.0  # grid steps from an edge at which its sides are tested


def _cross(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return ax * by - ay * bx


def _snapped_edges(areas: DataFrame) -> DataFrame:
    """Distinct edges (lo, hi) of each region on the grid, whichever way they run."""
    n = F.size("ring")
    point = lambda p: F.struct(F.round(p.x * UNITS).cast("long").alias("x"), F.round(p.y * UNITS).cast("long").alias("y"))
    edge = F.explode(F.transform("ring", lambda p, i: F.struct(point(p).alias("a"), point(F.col("ring")[(i + 1) % n]).alias("b"))))
    e = areas.where(n >= 3).select("region_name", edge.alias("e")).where("e.a <> e.b")
    return e.select("region_name", F.least("e.a", "e.b").alias("lo"), F.greatest("e.a", "e.b").alias("hi")).distinct()


def _meeting_points(edges: DataFrame) -> DataFrame:
    """Each edge with the points at which another edge of its region meets it."""
    corner = lambda p: F.struct((F.col(f"{p}.x") / UNITS).alias("x"), (F.col(f"{p}.y") / UNITS).alias("y"))
    # An edge as a flat outline: it stands in a few cells of the grid that fits its size ...
    homes = outline_cells(edges.withColumn("ring", F.array(corner("lo"), corner("hi"), corner("hi")))).drop("ring")
    # ... and looks for edges of its size or larger in the cells that it touches on their grids.
    grids = F.broadcast(homes.select(F.col("level").alias("grid")).distinct())
    seeking = homes.select("region_name", "lo", "hi", "level").distinct().join(grids, F.col("grid") <= F.col("level"))
    cell = lambda axis, f: F.floor(f(f"lo.{axis}", f"hi.{axis}") / UNITS * F.pow(F.lit(2.0), "grid")).cast("long")
    for axis in ("x", "y"):
        seeking = seeking.withColumn(f"c{axis}", F.explode(F.sequence(cell(axis, F.least), cell(axis, F.greatest))))
    seeking = seeking.select("region_name", F.col("grid").alias("level"), "cx", "cy", F.struct("lo", "hi").alias("e"), (F.col("grid") == F.col("level")).alias("peer"))
    found = homes.select("region_name", "level", "cx", "cy", F.struct("lo", "hi").alias("f"))
    pairs = seeking.join(found, ["region_name", "level", "cx", "cy"]).where(~F.col("peer") | (F.col("e") < F.col("f"))).select("region_name", "e", "f").distinct()

    px, py, rx, ry = (F.col(c) for c in ("e.lo.x", "e.lo.y", "f.lo.x", "f.lo.y"))
    ex, ey = F.col("e.hi.x") - px, F.col("e.hi.y") - py
    fx, fy = F.col("f.hi.x") - rx, F.col("f.hi.y") - ry
    turn, at_e, at_f = _cross(ex, ey, fx, fy), _cross(rx - px, ry - py, fx, fy), _cross(rx - px, ry - py, ex, ey)
    pairs = pairs.select("region_name", "e", "f", turn.alias("turn"), at_e.alias("at_e"), at_f.alias("at_f"))
    share_e, share_f = F.col("at_e") / F.col("turn"), F.col("at_f") / F.col("turn")
    crossing = F.struct(F.round(px + share_e * ex).cast("long").alias("x"), F.round(py + share_e * ey).cast("long").alias("y"))
    crossed = pairs.where(F.col("turn") != 0).where(share_e.between(0, 1) & share_f.between(0, 1)).select("region_name", "e", "f", crossing.alias("p"))
    # Edges on one line cut each other at their ends; ends order along the line as lo and hi do.
    along = pairs.where((F.col("turn") == 0) & (F.col("at_f") == 0))
    ends = lambda mine, other: F.filter(F.array(F.col(f"{other}.lo"), F.col(f"{other}.hi")), lambda p: (p > F.col(f"{mine}.lo")) & (p < F.col(f"{mine}.hi")))
    cuts = [crossed.select("region_name", F.explode(F.array("e", "f")).alias("edge"), "p"),
            along.select("region_name", F.col("e").alias("edge"), F.explode(ends("e", "f")).alias("p")),
            along.select("region_name", F.col("f").alias("edge"), F.explode(ends("f", "e")).alias("p"))]
    return cuts[0].unionByName(cuts[1]).unionByName(cuts[2])


def edge_pieces(areas: DataFrame) -> DataFrame:
    """The edges of each region's areas, cut so that no two pieces cross or cover each other: region_name, lo, hi."""
    edges = _snapped_edges(areas)
    own = edges.select("region_name", F.struct("lo", "hi").alias("edge"), F.explode(F.array("lo", "hi")).alias("p"))
    points = own.unionByName(_meeting_points(edges)).groupBy("region_name", "edge").agg(F.collect_set("p").alias("points"))
    # Along an edge, the distance from its start grows with the product below.
    dx, dy = F.col("edge.hi.x") - F.col("edge.lo.x"), F.col("edge.hi.y") - F.col("edge.lo.y")
    ordered = F.array_sort(F.transform("points", lambda p: F.struct(((p.x - F.col("edge.lo.x")) * dx + (p.y - F.col("edge.lo.y")) * dy).alias("d"), p.alias("p"))))
    pieces = points.select("region_name", ordered.alias("o")).select("region_name", F.explode(F.arrays_zip(
        F.slice("o", F.lit(1), F.size("o") - 1).alias("a"), F.slice("o", F.lit(2), F.size("o") - 1).alias("b"))).alias("s"))
    return pieces.select("region_name", F.least("s.a.p", "s.b.p").alias("lo"), F.greatest("s.a.p", "s.b.p").alias("hi")).distinct()


def union_edges(areas: DataFrame) -> DataFrame:
    """Directed edges (a, b) around the union of each region's areas, covered ground on their left.

    ``areas`` has region_name and ring; each ring covers ground by the even-odd rule.
    """
    pieces = edge_pieces(areas).checkpoint(eager=True)
    dx, dy = F.col("hi.x") - F.col("lo.x"), F.col("hi.y") - F.col("lo.y")
    length = F.sqrt(dx.cast("double") ** 2 + dy.cast("double") ** 2)
    side = lambda sign: F.struct(F.lit(sign > 0).alias("left"),
                                 (((F.col("lo.x") + F.col("hi.x")) / 2 - dy / length * sign * _ASIDE) / UNITS).alias("x"),
                                 (((F.col("lo.y") + F.col("hi.y")) / 2 + dx / length * sign * _ASIDE) / UNITS).alias("y"))
    snapped = F.transform("ring", lambda p: F.struct((F.round(p.x * UNITS) / UNITS).alias("x"), (F.round(p.y * UNITS) / UNITS).alias("y")))
    cells = outline_cells(areas.select("region_name", snapped.alias("ring")).distinct())
    grids = F.broadcast(cells.select("level").distinct())
    tests = pieces.select("region_name", "lo", "hi", F.inline(F.array(side(1), side(-1)))).join(grids)
    for axis in ("x", "y"):
        tests = tests.withColumn(f"c{axis}", F.floor(F.col(axis) * F.pow(F.lit(2.0), "level")).cast("long"))
    covered = (tests.join(cells, ["region_name", "level", "cx", "cy"]).where(point_in_ring(F.col("x"), F.col("y"), F.col("ring")))
               .groupBy("region_name", "lo", "hi").agg(F.max("left").alias("left"), F.max(~F.col("left")).alias("right")))
    bounds = covered.where(F.col("left") != F.col("right"))
    return bounds.select("region_name", F.when(F.col("left"), F.col("lo")).otherwise(F.col("hi")).alias("a"),
                         F.when(F.col("left"), F.col("hi")).otherwise(F.col("lo")).alias("b"))


def region_outlines(areas: DataFrame) -> DataFrame:
    """Number of areas, area and outline of the union for each parent_id and name.

    ``areas`` has parent_id, name and ring; missing names are one name.  The
    outline lists the rings around the union, holes included.  Areas without
    any ground give an area of 0 and no rings.
    """
    # Missing values are left out of the text, so they differ from all others.
    named = areas.withColumn("region_name", F.to_json(F.struct("parent_id", "name")))
    chained = chain_rings(union_edges(named.select("region_name", "ring")).checkpoint(eager=True))
    ax, ay, bx, by = (F.col(c).cast("decimal(18,0)") for c in ("edge.a.x", "edge.a.y", "edge.b.x", "edge.b.y"))
    corner = F.struct((F.col("edge.a.x") / UNITS).alias("x"), (F.col("edge.a.y") / UNITS).alias("y"))
    rings = chained.groupBy("region_name", "lab").agg(
        F.sum(ax * by - bx * ay).alias("area2"), F.array_sort(F.collect_list(F.struct("position", corner.alias("p")))).alias("corners"))
    shapes = rings.groupBy("region_name").agg((F.sum("area2").cast("double") / 2 / UNITS / UNITS).alias("area"),
                                              F.collect_list(F.transform("corners", lambda c: c.p)).alias("outline"))
    counts = named.groupBy("region_name", "parent_id", "name").agg(F.count(F.lit(1)).alias("areas"))
    return counts.join(shapes, "region_name", "left").select(
        "parent_id", "name", "areas", F.coalesce("area", F.lit(0.0)).alias("area"),
        F.coalesce("outline", F.array().cast("array<array<struct<x:double,y:double>>>")).alias("outline"))
