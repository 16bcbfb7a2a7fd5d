"""How much of one polygon lies in another, and polygons cut into web map tiles.

A shape is a MultiPolygon.  It covers what lies inside the outer ring of one of
its parts and outside that part's holes; parts that overlap count once.

Areas come from vertical slabs.  Slabs end at every vertex and at every crossing
of two edges, so that within a slab edges keep their order and the covered
length at the middle times the width is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urna.operators import geometry as geo

_CHUNK = 1_000_000
#: Tiles that hold less of a shape than this part of it, or of themselves, only touch it.
_TOUCH = 1e-9
_MERCATOR_LIMIT = 85.06
TILES_SCHEMA = "zoom int, x int, y int, cobertura double, geometry struct<type string, coordinates array<array<array<array<double>>>>>"

Shape = list[list[np.ndarray]]  # parts of rings of points


def to_shape(coordinates) -> Shape:
    """Rings as arrays of points, closed; those of fewer than three points cover nothing and go."""
    parts = []
    for part in coordinates:
        rings = [np.array([list(p)[:2] for p in ring], float).reshape(-1, 2) for ring in part]
        if rings and len(rings[0]) >= 3:
            parts.append([np.concatenate([r, r[:1]]) for r in rings if len(r) >= 3])
    return parts


def _edges(shapes: Sequence[Shape]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges from west to east, without vertical ones: both ends, and (shape, part, ring, is a hole)."""
    a, b, owner = [], [], []
    part_id = ring_id = 0
    for s, shape in enumerate(shapes):
        for part in shape:
            for r, ring in enumerate(part):
                a.append(ring[:-1])
                b.append(ring[1:])
                owner.append(np.tile([s, part_id, ring_id, r > 0], (len(ring) - 1, 1)))
                ring_id += 1
            part_id += 1
    a, b, owner = np.concatenate(a), np.concatenate(b), np.concatenate(owner)
    back = a[:, :1] > b[:, :1]
    a, b = np.where(back, b, a), np.where(back, a, b)
    slanted = a[:, 0] < b[:, 0]
    return a[slanted], b[slanted], owner[slanted]


def _crossings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where, from west to east, two edges cross."""
    found = [np.zeros(0)]
    for i, j in geo._near_pairs(a, b, _CHUNK):
        u, v, w = b[i] - a[i], b[j] - a[j], a[j] - a[i]
        turn = u[:, 0] * v[:, 1] - u[:, 1] * v[:, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            s = (w[:, 0] * v[:, 1] - w[:, 1] * v[:, 0]) / turn
            t = (w[:, 0] * u[:, 1] - w[:, 1] * u[:, 0]) / turn
        hit = (turn != 0) & (s >= 0) & (s <= 1) & (t >= 0) & (t <= 1)
        found.append((a[i, 0] + s * u[:, 0])[hit])
    return np.concatenate(found)


def common_area(*shapes: Shape) -> float:
    """Area of what all the shapes cover; of a single shape, its own area."""
    if not all(shapes):
        return 0.0
    a, b, owner = _edges(shapes)
    if len(np.unique(owner[:, 0])) < len(shapes):
        return 0.0
    west = max(a[owner[:, 0] == s, 0].min() for s in range(len(shapes)))
    east = min(b[owner[:, 0] == s, 0].max() for s in range(len(shapes)))
    near = (a[:, 0] < east) & (b[:, 0] > west)
    if west >= east:
        return 0.0
    a, b, owner = a[near], b[near], owner[near]
    cuts = np.unique(np.clip(np.concatenate([a[:, 0], b[:, 0], _crossings(a, b)]), west, east))
    first, stop = np.searchsorted(cuts, np.maximum(a[:, 0], west)), np.searchsorted(cuts, np.minimum(b[:, 0], east))
    # Slabs are taken together up to about a chunk of edges inside them.
    inside = np.cumsum(np.bincount(first, minlength=len(cuts)) - np.bincount(stop, minlength=len(cuts)))
    total, begin = 0.0, 0
    filled = np.cumsum(inside)
    while begin < len(cuts) - 1:
        before = filled[begin - 1] if begin else 0
        end = min(len(cuts) - 1, max(begin + 1, int(np.searchsorted(filled, before + _CHUNK))))
        total += _slabs_area(a, b, owner, cuts, np.maximum(first, begin), np.minimum(stop, end), len(shapes))
        begin = end
    return total


def _slabs_area(a, b, owner, cuts, first, stop, n_shapes: int) -> float:
    count = np.maximum(stop - first, 0)
    edge = np.repeat(np.arange(len(a)), count)
    slab = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count) + first[edge]
    middle = (cuts[slab] + cuts[slab + 1]) / 2
    y = a[edge, 1] + (middle - a[edge, 0]) / (b[edge, 0] - a[edge, 0]) * (b[edge, 1] - a[edge, 1])
    shape, part, ring, hole = owner[edge].T

    # From south to north, a ring's edges enter and leave it in turn.
    order = np.lexsort((y, ring, slab))
    new = np.ones(len(order), bool)
    new[1:] = (slab[order][1:] != slab[order][:-1]) | (ring[order][1:] != ring[order][:-1])
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    step = np.empty(len(order), np.int64)
    step[order] = 1 - 2 * (rank % 2)

    # All steps of a group add up to 0, so that running sums need no reset between groups.
    order = np.lexsort((y, part, slab))
    outer, holes = (np.cumsum(np.where(hole[order] == h, step[order], 0)) for h in (0, 1))
    step[order] = np.diff(((outer > 0) & (holes <= 0)).astype(np.int64), prepend=0)

    order = np.lexsort((y, slab))
    covered = np.ones(len(order), bool)
    for s in range(n_shapes):
        covered &= np.cumsum(np.where(shape[order] == s, step[order], 0)) > 0
    y, slab = y[order], slab[order]
    width = cuts[slab + 1] - cuts[slab]
    return float((np.diff(y) * width[:-1])[covered[:-1]].sum())


def _overlap_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        ones = [to_shape(g["coordinates"]) for g in pairs["geometry"]]
        areas = [common_area(one, to_shape(g["coordinates"])) for one, g in zip(ones, pairs["other_geometry"])]
        whole = [common_area(one) for one in ones]
        yield pairs.drop(columns=["geometry", "other_geometry"]).assign(area=areas, whole_area=whole)


def _in_cells(shapes: DataFrame, box: str, cell: float) -> DataFrame:
    """One row per shape and grid cell that its box, put in column ``box``, meets."""
    boxed = shapes.withColumn(box, F.struct(*geo.geometry_bounds(F.col("geometry"))))
    at = lambda side: F.floor(F.col(f"{box}.{side}") / cell)
    boxed = boxed.where(F.col(f"{box}.min_lon").isNotNull())
    rows = boxed.withColumn("cell_x", F.explode(F.sequence(at("min_lon"), at("max_lon"))))
    return rows.withColumn("cell_y", F.explode(F.sequence(at("min_lat"), at("max_lat"))))


def overlaps(shapes: DataFrame, others: DataFrame, cell: float = 0.5) -> DataFrame:
    """Pairs of a shape and another that overlap: the ``area`` they share and the shape's ``whole_area``.

    Both tables have a ``geometry``; their other columns have different names
    and stay.  Shapes without a geometry overlap nothing.  Only shapes that meet
    the same cells of a grid, ``cell`` degrees wide, are compared.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(geo)
    left = _in_cells(shapes, "box", cell)
    right = _in_cells(others, "other_box", cell).withColumnRenamed("geometry", "other_geometry")
    corner = lambda side: F.greatest(f"box.{side}", f"other_box.{side}")
    pairs = left.join(right, ["cell_x", "cell_y"]).where(
        (corner("min_lon") < F.least("box.max_lon", "other_box.max_lon"))
        & (corner("min_lat") < F.least("box.max_lat", "other_box.max_lat"))
        # Boxes can meet in many cells: the pair counts in the one with the corner of what they share.
        & (F.floor(corner("min_lon") / cell) == F.col("cell_x"))
        & (F.floor(corner("min_lat") / cell) == F.col("cell_y"))
    )
    pairs = pairs.drop("cell_x", "cell_y", "box", "other_box")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema if f.name not in ("geometry", "other_geometry")]
    return pairs.mapInPandas(_overlap_batches, ", ".join([*kept, "area double", "whole_area double"])).where("area > 0")


# ---------------------------------------------------------------------------
# Tiles


def to_world(shape: Shape) -> Shape:
    """Lon/lat to the Web Mercator square: x from the west and y from the north, both from 0 to 1."""

    def project(ring: np.ndarray) -> np.ndarray:
        lat = np.radians(np.clip(ring[:, 1], -_MERCATOR_LIMIT, _MERCATOR_LIMIT))
        return np.stack([(ring[:, 0] + 180) / 360, 0.5 - np.arcsinh(np.tan(lat)) / (2 * np.pi)], axis=1)

    return [[project(ring) for ring in part] for part in shape]


def _clip_ring(ring: np.ndarray, axis: int, at: float, sign: int) -> np.ndarray:
    """The closed ring on one side of a line: ``sign * (coordinate - at) >= 0``."""
    depth = sign * (ring[:, axis] - at)
    if depth.min() >= 0:
        return ring
    if depth.max() <= 0:
        return ring[:0]
    a, b, da, db = ring[:-1], ring[1:], depth[:-1], depth[1:]
    crosses = (da < 0) != (db < 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        met = a + (da / (da - db))[:, None] * (b - a)
    met[:, axis] = at
    points = np.stack([a, met], axis=1).reshape(-1, 2)[np.stack([da >= 0, crosses], axis=1).ravel()]
    return np.concatenate([points, points[:1]])


def clip(shape: Shape, axis: int, at: float, sign: int) -> Shape:
    parts = []
    for part in shape:
        rings = [_clip_ring(ring, axis, at, sign) for ring in part]
        if len(rings[0]) > 3:
            parts.append([r for r in rings if len(r) > 3])
    return parts


def _ring_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return abs(float(x[:-1] @ y[1:] - x[1:] @ y[:-1])) / 2


def cut_into_tiles(shape: Shape, zooms: Sequence[int]) -> Iterator[tuple[int, int, int, float, Shape]]:
    """(zoom, x, y, covered fraction of the tile, what the tile has of the shape) for each tile that it covers in part.

    ``shape`` is in the world square.  Each tile is cut from what its parent has of the shape.
    """
    for axis in (0, 1):
        shape = clip(clip(shape, axis, 0.0, 1), axis, 1.0, -1)
    plain = len(shape) == 1 and len(shape[0]) == 1 and not geo.rings_cross(shape[0])
    area = lambda s: (_ring_area(s[0][0]) if s else 0.0) if plain else common_area(s)
    whole, wanted = area(shape), set(zooms)
    waiting = [(0, 0, 0, shape)] if wanted else []
    while waiting:
        zoom, x, y, own = waiting.pop()
        tile = 0.25**zoom
        covered = area(own)
        if covered <= _TOUCH * min(whole, tile):
            continue
        if zoom in wanted:
            yield zoom, x, y, min(covered / tile, 1.0), own
        if zoom < max(wanted):
            side = 0.5 ** (zoom + 1)
            for i, half in enumerate([clip(own, 0, (2 * x + 1) * side, -1), clip(own, 0, (2 * x + 1) * side, 1)]):
                for j, sign in enumerate([-1, 1]):
                    waiting.append((zoom + 1, 2 * x + i, 2 * y + j, clip(half, 1, (2 * y + 1) * side, sign)))


def tiles(shapes: DataFrame, zooms: Sequence[int], units: int = 4096) -> DataFrame:
    """Each shape's tiles with the covered fraction and the clipped polygon, in ``units`` a tile from its north-west corner.

    Columns other than ``geometry`` stay.  Shapes without a geometry have no tiles.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(geo)
    names = [c for c in shapes.columns if c != "geometry"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *keys, geometry in batch[[*names, "geometry"]].itertuples(index=False, name=None):
                for zoom, x, y, covered, own in cut_into_tiles(to_world(to_shape(geometry["coordinates"])), zooms):
                    local = [[((ring * 2**zoom - [x, y]) * units).tolist() for ring in part] for part in own]
                    rows.append((*keys, zoom, x, y, covered, {"type": "MultiPolygon", "coordinates": local}))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = [*names, "zoom", "x", "y", "cobertura", "geometry"]
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in shapes.schema if f.name != "geometry"]
    return shapes.where("geometry.coordinates IS NOT NULL").mapInPandas(run, ", ".join([*kept, TILES_SCHEMA]))
