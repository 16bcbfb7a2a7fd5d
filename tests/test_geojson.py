"""GeoJSON collections that several tasks read together."""

import json
import random

import pytest

from urna.sources.geojson import read_geojson


def made_up_features(n):
    r = random.Random(4)
    odd = ['a "quoted" name', "brace } in { text", "back\\slash\\", "línea\nnueva", "", None, "}}", '"{', "Feature", "007"]
    out = []
    for i in range(n):
        ring = [[r.uniform(-70, -50), r.uniform(-50, -20)] for _ in range(r.choice([4, 40]))]
        shape = r.choice([None, {"type": "Polygon", "coordinates": [ring]}, {"coordinates": [[ring], [ring, ring]], "type": "MultiPolygon"}])
        members = [("type", "Feature"), ("properties", {"code": f"{i:05}", "name": r.choice(odd)}), ("geometry", shape)]
        r.shuffle(members)
        out.append(dict(members))
    return out


@pytest.mark.parametrize("indent", [None, 1])
def test_a_collection_read_in_blocks_gives_its_features(spark, tmp_path, indent):
    features = made_up_features(300)
    crs = {"type": "name", "properties": {"name": "a } b { c"}}
    (tmp_path / "a.geojson").write_text(json.dumps({"type": "FeatureCollection", "name": "x } { \\", "crs": crs, "features": features}, indent=indent))
    (tmp_path / "b.geojson").write_text(json.dumps({"features": features[:2], "note": "}", "type": "FeatureCollection"}, ensure_ascii=False) + "\n")
    (tmp_path / "c.geojson").write_text('{"type": "FeatureCollection", "features": []}')
    expected = []
    for f in features + features[:2]:
        g = f["geometry"]
        shape = g and (g["coordinates"] if g["type"] == "MultiPolygon" else [g["coordinates"]])
        expected.append((f["properties"]["code"], f["properties"]["name"], shape))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700", "10001", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_geojson(spark, str(tmp_path), ["code", "name"]).collect()
            got = [(r["code"], r["name"], r["geometry"] and r["geometry"]["coordinates"]) for r in rows]
            key = lambda x: (x[0], str(x))
            assert sorted(got, key=key) == sorted(expected, key=key)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
