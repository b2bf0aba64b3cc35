"""Hard negatives against a search through all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from personae.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, point string, tile string, windows string"


def odd_vectors(n=900, size=6):
    """Made-up vectors in loose groups, with copies, ties, zeros, nulls and values that aren't finite."""
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.4) for _ in range(size)] for _ in range(8)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(60)] + [rows[0], rows[7]]
    rows += [(2000, None, 1), (2100, [0.0] * size, 1), (2001, [0.1] * (size - 1) + [None], 1), (2002, [0.1] * (size - 1) + [math.inf], 1),
             (2003, [math.nan] * size, 2), (2004, [0.5] * size, None), (2005, [], 1), (None, [0.5] * size, 1)]
    return rows


def expected(rows, wanted, k=5):
    f32 = lambda x: __import__("numpy").float32(x).item()
    usable = {i: (tuple(math.floor(256 * f32(x)) for x in v), label) for i, v, label in rows
              if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (va, la) in usable.items():
        if not wanted(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, (v, label) in usable.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == la][:k]:
            near = [(-n, j) for n, j, label in scores if label != la and 80 * -p <= 100 * -n <= 100 * -p][:k]
            out += [(a, i, r + 1, j, -p, n) for r, (n, j) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("page,tile", [(256, 65_536), (8, 100)])
def test_matches_all_pairs(spark, monkeypatch, page, tile):
    monkeypatch.setattr(H, "ROWS_PER_PAGE", page)
    monkeypatch.setattr(H, "ROWS_PER_TILE", tile)
    monkeypatch.setattr(H, "ANCHORS_PER_BLOCK", 30)
    rows = odd_vectors()
    df = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    got = sorted(map(tuple, H.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    wanted = expected(rows, lambda i: i % 10 == 0)
    assert len(wanted) > 500 and got == wanted


def test_few_or_no_rows(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    rows = [(0, [1.0, 0.0], 1, "", "", ""), (1, [1.0, 0.0], 1, "", "", ""), (2, [0.9, 0.0], 2, "", "", ""), (3, [0.1, 0.0], 2, "", "", "")]
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 58880)]


def test_pages_out_of_reach_are_passed_over(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(5000, 2)) * 100).astype(np.int64)
    monkeypatch.setattr(H, "ROWS_PER_PAGE", 16)
    tree = H.RTree(points, np.arange(5000), np.zeros(5000, np.int64))
    read = []

    class Counted(H.Best):
        def take(self, scores, ids):
            read.append(len(ids))
            super().take(scores, ids)
    best = Counted(-(1 << 63), (1 << 63) - 1, 5, np.zeros(0, np.int64), np.zeros(0, np.int64))
    tree.search(points[0], 0, 0, True, [best])
    scores = points @ points[0]
    order = [i for i in np.lexsort((np.arange(5000), -scores)) if i != 0][:5]
    assert best.ids.tolist() == order and sum(read) < 500
