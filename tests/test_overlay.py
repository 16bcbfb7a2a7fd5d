"""Shared areas and map tiles of polygons, against shapes of known area and counted points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from urna.operators.overlay import common_area, cut_into_tiles, overlaps, tiles, to_shape, to_world
from urna.plans import overlays

from table_folder import data_dir

GEOMETRY = "geometry struct<type string, coordinates array<array<array<array<double>>>>>"


def _box(west, south, east, north):
    corners = [(west, south), (east, south), (east, north), (west, north), (west, south)]
    return [[float(x), float(y)] for x, y in corners]


def _polygon(*parts):
    return {"type": "MultiPolygon", "coordinates": [list(part) for part in parts]}


def _covers(shape, points):
    """Whether each point is inside an outer ring and outside that part's holes, by counting edges below it."""

    def inside(ring):
        odd = np.zeros(len(points), bool)
        for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
            spans = (x0 <= points[:, 0]) != (x1 <= points[:, 0])
            with np.errstate(divide="ignore", invalid="ignore"):
                odd ^= spans & (y0 + (points[:, 0] - x0) / (x1 - x0) * (y1 - y0) < points[:, 1])
        return odd

    covered = np.zeros(len(points), bool)
    for outer, *holes in shape:
        covered |= inside(outer) & ~np.any([np.zeros(len(points), bool), *map(inside, holes)], axis=0)
    return covered


def _star(rng, centre, size):
    angle = np.sort(rng.uniform(0, 2 * np.pi, rng.integers(3, 12)))
    points = np.stack([np.cos(angle), np.sin(angle)], axis=1) * rng.uniform(0.3, 1, (len(angle), 1)) * size + centre
    return points.tolist()


def test_areas_of_boxes_with_holes_and_overlapping_parts():
    square = to_shape([[_box(0, 0, 4, 4)]])
    assert common_area(square) == pytest.approx(16)
    assert common_area(to_shape([[_box(0, 0, 4, 4), _box(1, 1, 2, 2)]])) == pytest.approx(15)
    twice = to_shape([[_box(0, 0, 2, 2)], [_box(1, 1, 3, 3)], [_box(0, 0, 2, 2)]])
    assert common_area(twice) == pytest.approx(7)
    # A part fills the hole of another.
    assert common_area(to_shape([[_box(0, 0, 4, 4), _box(1, 1, 3, 3)], [_box(1, 1, 2, 3)]])) == pytest.approx(14)
    assert common_area(square, to_shape([[_box(3, 3, 9, 9)]])) == pytest.approx(1)
    assert common_area(square, to_shape([[_box(4, 0, 5, 4)]])) == 0
    assert common_area(square, to_shape([[_box(1, 4, 2, 5)]])) == pytest.approx(0, abs=1e-12)
    assert common_area(square, []) == 0
    assert common_area(square, to_shape([[[[1, 1], [1, 3], [1, 1]]]])) == 0


def test_areas_equal_the_share_of_points_that_are_covered():
    rng = np.random.default_rng(17)
    points = rng.uniform(-2, 2, (200_000, 2))
    for _ in range(25):
        one, other = (
            to_shape([[_star(rng, rng.uniform(-0.7, 0.7, 2), 1.2), _star(rng, rng.uniform(-0.5, 0.5, 2), 0.5)] for _ in range(rng.integers(1, 4))])
            for _ in range(2)
        )
        want = 16 * (_covers(one, points) & _covers(other, points)).mean()
        assert common_area(one, other) == pytest.approx(want, abs=0.05)


def test_tiles_hold_the_whole_shape_at_every_zoom():
    rng = np.random.default_rng(3)
    shapes = [
        [[_box(-70, -50, -60, -40), _box(-68, -48, -63, -42)], [_box(-61, -45, -50, -30)]],
        [[_star(rng, np.array([-60.0, -35.0]), 8)]],
        [[_box(-180, -90, 180, 90)]],
        [[_box(-0.001, -0.001, 0.001, 0.001)]],
    ]
    for coordinates in shapes:
        world = to_world(to_shape(coordinates))
        found = list(cut_into_tiles(world, range(7)))
        assert len({t[:3] for t in found}) == len(found)
        whole = min(common_area(world), 1.0)
        for zoom in range(7):
            own = [t for t in found if t[0] == zoom]
            assert sum(t[3] for t in own) * 0.25**zoom == pytest.approx(whole, rel=1e-6)
            square = lambda x, y: to_shape([[np.array(_box(x, y, x + 1, y + 1)) / 2**zoom]])
            for _, x, y, covered, _ in own[:20]:
                assert covered == pytest.approx(common_area(world, square(x, y)) * 4**zoom, rel=1e-6, abs=1e-9)
    assert sorted(t[:3] for t in cut_into_tiles(to_world(to_shape(shapes[3])), [1])) == [(1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1)]
    assert list(cut_into_tiles([], [0, 1])) == []


def test_overlapping_pairs_come_once_with_any_grid(spark):
    ones = spark.createDataFrame([("a", _polygon([_box(0, 0, 2, 2)])), ("b", _polygon([_box(5, 5, 6, 6)])), ("none", None)], f"one string, {GEOMETRY}")
    others = spark.createDataFrame(
        [("left", _polygon([_box(-3, -3, 1, 3)])), ("right", _polygon([_box(1, -3, 5, 3)])), ("none", None)], f"other string, {GEOMETRY}"
    )
    for cell in (0.3, 1.0, 50.0):
        got = sorted(tuple(r) for r in overlaps(ones, others, cell).select("one", "other", "area", "whole_area").collect())
        assert [(r[0], r[1]) for r in got] == [("a", "left"), ("a", "right")]
        assert [x for r in got for x in r[2:]] == pytest.approx([2, 4, 2, 4])
    assert tiles(ones.where("one = 'none'"), [0]).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_circuit_shares_equal_counted_points(spark, tables):
    """Departments may lie over each other, so the shares of a circuit can add up to more than 1."""
    got = overlays.circuit_department_overlay(spark, data_dir(tables)).toPandas()
    assert len(got) and not got.duplicated(["in1_prov", "circuito_id", "in1_dpto"]).any()
    shares = got.set_index(["in1_prov", "circuito_id", "in1_dpto"])["share"].to_dict()
    circuits, named = {}, {}
    for r in spark.read.parquet(f"{data_dir(tables)}/circuit_shapes.parquet").collect():
        key = r["in1_prov"], r["circuito"].strip().rjust(6, "0")
        circuits.setdefault(key, []).extend(r["geometry"]["coordinates"] if r["geometry"] else [])
        named.setdefault(key, set()).add(r["in1_dpto"])
    areas = spark.read.parquet(f"{data_dir(tables)}/area_shapes.parquet").where("nivel = 'departamento' AND geometry IS NOT NULL").collect()
    departments = {r["in1"]: to_shape(r["geometry"]["coordinates"]) for r in areas}
    rng = np.random.default_rng(29)
    for key in sorted(k for k in circuits if circuits[k])[::12]:
        circuit = to_shape(circuits[key])
        corners = np.concatenate([ring for part in circuit for ring in part])
        points = rng.uniform(corners.min(axis=0), corners.max(axis=0), (4000, 2))
        points = points[_covers(circuit, points)]
        for code, department in departments.items():
            ring = department[0][0]
            apart = len(department) == 1 and ((ring.max(axis=0) < points.min(axis=0)) | (ring.min(axis=0) > points.max(axis=0))).any()
            want = 0 if apart else _covers(department, points).mean()
            assert shares.get((*key, code), 0) == pytest.approx(want, abs=0.05)
    for r in got.itertuples():
        assert r.declarado == (r.in1_dpto in named[r.in1_prov, r.circuito_id])


def test_written_tiles_carry_the_shares_of_their_area(spark, tmp_path):
    out = str(tmp_path / "tiles")
    first = overlays.map_tile_export(spark, data_dir("sf0.001"), range(8), out).count()
    rows = overlays.map_tile_export(spark, data_dir("sf0.001"), range(6), out)
    written = spark.read.parquet(out)
    assert 0 < rows.count() == written.count() < first
    assert rows.groupBy("nivel", "zoom", "x", "y", "in1").count().where("count > 1").count() == 0
    assert {r[0] for r in rows.select("nivel").distinct().collect()} == {"provincia", "departamento", "circuito"}
    assert rows.where("cobertura <= 0 OR cobertura > 1 OR propiedades < 1").count() == 0
    corners = F.flatten(F.flatten("geometry.coordinates"))
    outside = F.exists(corners, lambda p: (p[0] < -1e-6) | (p[1] < -1e-6) | (p[0] > 4096 + 1e-6) | (p[1] > 4096 + 1e-6))
    assert written.where(outside).count() == 0
