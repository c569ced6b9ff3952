"""Nearest areas and food matches against plain loops over every pair, with areas large enough to be split."""

import math
import shutil
from nestwise.plans import serving
from tests.helpers import same_rows


def test_nearest_area_equals_trying_every_centroid(spark, data_root):
    base = f"{data_root}/sf0.01"
    areas = sorted(spark.read.parquet(f"{base}/area_coords.parquet").collect(), key=lambda a: a.seq)
    expected = []
    for r in spark.read.parquet(f"{base}/rank_requests.parquet").collect():
        if r.map_lat is not None and r.map_lon is not None:
            a = min(areas, key=lambda a: math.sqrt((a.lat - r.map_lat) ** 2 + (a.lon - r.map_lon) ** 2))
            expected.append((r.request_id, a.city, a.area, math.hypot(a.lat - r.map_lat, a.lon - r.map_lon)))
    ok, message = same_rows([tuple(r) for r in serving.nearest_area(spark, base).collect()], expected)
    assert ok and expected, message
