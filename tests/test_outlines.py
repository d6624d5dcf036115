"""Unions of overlapping areas against sweeping over them; all areas are made up for the test."""

import collections
import random

import pytest

from adtally.operators.outlines import region_outlines

AREAS = "parent_id long, name string, ring array<struct<x: double, y: double>>"


def crossings(ring, x):
    """Heights at which a ring crosses the vertical line at x."""
    return sorted(ay + (by - ay) * (x - ax) / (bx - ax) for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]) if (ax > x) != (bx > x))


def covered(rings, x):
    """Length of the line at x that any ring covers."""
    spans = sorted(s for ring in rings for s in zip(*[iter(crossings(ring, x))] * 2))
    total, top = 0.0, float("-inf")
    for low, high in spans:
        total, top = total + max(0.0, high - max(low, top)), max(top, high)
    return total


def union_area(rings):
    """Between two neighbouring corners or crossings the covered length changes evenly, so its middle stands for all of it."""
    edges = [(a, b) for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])]
    xs = {a[0] for a, _ in edges}
    for k, ((ax, ay), (bx, by)) in enumerate(edges):
        for (cx, cy), (dx, dy) in edges[:k]:
            turn = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
            if turn:
                xs.add(ax + ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / turn * (bx - ax))
    xs = sorted(xs)
    return sum((b - a) * covered(rings, (a + b) / 2) for a, b in zip(xs, xs[1:]))


def holds(rings, x, y):
    return sum(sum(h > y for h in crossings(ring, x)) for ring in rings) % 2 == 1


def square(x, y, size=1.0):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]


@pytest.fixture(scope="module")
def areas():
    rng = random.Random(8)
    eighth = lambda v: round(v * 8) / 8
    shape = lambda x, y: [(eighth(x + rng.uniform(-2, 2)), eighth(y + rng.uniform(-2, 2))) for _ in range(rng.randint(3, 7))]  # often crosses itself
    out = {(1, f"r{k}"): [shape(rng.uniform(0, 5), rng.uniform(0, 5)) for _ in range(12)] for k in range(6)}
    out[1, None] = [square(0, 0), square(0.5, 0.5), square(0, 0)]
    out[2, None] = [square(0, 0), square(1, 0.25), square(3, 3), square(4, 4)]  # share part of an edge; touch at a corner
    out[2, ""] = [square(0, 0, 4), square(1, 1)]
    out[2, "ring"] = [[(0, 0), (4, 0), (4, 1), (0, 1)], [(0, 3), (4, 3), (4, 4), (0, 4)], [(0, 0), (1, 0), (1, 4), (0, 4)], [(3, 0), (4, 0), (4, 4), (3, 4)]]
    out[3, "flat"] = [[(0, 0), (1, 1), (2, 2)]]
    return {k: [[(float(x), float(y)) for x, y in ring] for ring in rings] for k, rings in out.items()}


def test_outlines_enclose_exactly_the_union(spark, areas):
    rows = [(*key, ring) for key, rings in areas.items() for ring in rings]
    got = {(r.parent_id, r.name): r for r in region_outlines(spark.createDataFrame(rows, AREAS)).collect()}
    assert {k: r.areas for k, r in got.items()} == collections.Counter((p, n) for p, n, _ in rows)
    rng = random.Random(1)
    for key, rings in areas.items():
        outline = [[(p.x, p.y) for p in ring] for ring in got[key].outline]
        assert got[key].area == pytest.approx(union_area(rings), abs=1e-5), key
        for _ in range(300):
            x, y = rng.uniform(-3, 8), rng.uniform(-3, 8)
            assert holds(outline, x, y) == any(holds([ring], x, y) for ring in rings), (key, x, y)
    assert got[1, None].area == 1.75 and got[2, None].area == 4 and got[2, ""].area == 16 and len(got[2, ""].outline) == 1
    assert (got[2, "ring"].area, len(got[2, "ring"].outline)) == (12, 2)  # a hole
    assert (got[3, "flat"].area, got[3, "flat"].outline) == (0, [])
