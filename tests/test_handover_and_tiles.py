"""CSV files against the posts they were written from, and map tiles against counting point by point."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from postlens.operators.map_tiles import tile_pyramid
from postlens.session import fresh_output_dir
from postlens.sources.handover import read_exact_csv, write_exact_csv


def test_every_text_comes_back(spark):
    # Made-up texts that CSV readers tend to change.
    texts = [None, "", '""', '"', "a,b", "\\N", "null", " lead", "trail ", "line\nfeed", "cr\rx", "crlf\r\nx", "\\", '\\"', 'a\\"b,"',
             "#x", "\t", "\n", "\r", " ", "é🙂", "a\x00b", 'x\x00"y', "﻿mark"]
    rows = [(str(i), a, b) for i, (a, b) in enumerate(product(texts, texts))]
    path = fresh_output_dir(spark, "exact-csv")
    write_exact_csv(spark.createDataFrame(rows, "id string, a string, `b c` string"), path, max_rows=50)
    assert sorted(map(tuple, read_exact_csv(spark, path, ["id", "a", "b c"]).collect())) == sorted(rows)


@pytest.mark.parametrize("flat", [False, True])
def test_tiles_count_every_point_at_every_level(spark, flat):
    random = np.random.default_rng(1)
    points = [(float(a), 2.5 if flat else float(b), int(c))
              for a, b, c in zip(random.normal(0, 3, 300), random.normal(5, 1, 300), random.integers(-1, 3, 300))]
    tiles = tile_pyramid(spark.createDataFrame(points, "pc1 double, pc2 double, cluster int"), levels=4).collect()
    expected = defaultdict(Counter)
    low, high = np.min(points, axis=0), np.max(points, axis=0)
    for a, b, c in points:
        for z in range(4):
            at = [min(int((v - low[i]) / (high[i] - low[i]) * 2 ** z), 2 ** z - 1) if high[i] > low[i] else 0 for i, v in enumerate((a, b))]
            expected[z, *at][c] += 1
    assert {(t["level"], t["x"], t["y"]): {c["cluster"]: c["posts"] for c in t["clusters"]} for t in tiles} == expected
    for t in tiles:
        assert t["posts"] == sum(c["posts"] for c in t["clusters"])
        assert [c["cluster"] for c in t["clusters"]] == sorted(c["cluster"] for c in t["clusters"])
        inside = [p for p in points if t["pc1_lo"] - 1e-9 <= p[0] <= t["pc1_hi"] + 1e-9 and t["pc2_lo"] - 1e-9 <= p[1] <= t["pc2_hi"] + 1e-9]
        assert len(inside) >= t["posts"]


def test_no_points_no_tiles(spark):
    assert tile_pyramid(spark.createDataFrame([], "pc1 double, pc2 double, cluster int")).collect() == []
