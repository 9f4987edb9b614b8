"""Hard-negative mining against a brute-force version, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from eventlake.llm import hard_negatives
from eventlake.llm.hard_negatives import ResidueProduct, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, tile string"


def expected(rows, positives=5, negatives=3):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    for anchor in (i for i in whole if i % 10 == 0):
        ranked = sorted((-score(anchor, i), i) for i in whole if i != anchor)
        own = [(-s, i) for s, i in ranked if whole[i][0] == whole[anchor][0]][:positives]
        for best, positive in own:
            other = [(-s, i) for s, i in ranked if whole[i][0] != whole[anchor][0] and 50 * best <= -100 * s <= 95 * best]
            for rank, (value, negative) in enumerate(other[:negatives], 1):
                yield anchor, positive, rank, negative, best, value


@pytest.mark.parametrize("tile", [16, 8192])
def test_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rng = random.Random(3)
    vector = lambda: [float(np.float32(rng.choice([rng.gauss(0.2, 0.5), 0.5]))) for _ in range(8)]
    rows = [(i, vector(), rng.randrange(3)) for i in range(150)]
    rows += [(i, rows[7][1], i % 2) for i in range(150, 190)]  # one vector many times over
    rows += [(190, None, 1), (200, [], 1), (210, [None] * 8, 1), (220, [math.nan] * 8, 1), (230, [math.inf] * 8, 1),
             (240, vector(), None), (None, vector(), 1), (250, vector()[:3], 2), (251, vector(), 77)]
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows] + [(*rows[5], "x", "x")], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(frame, lambda i: i % 10 == 0).collect()]
    assert sorted(got) == sorted(expected(rows)) and got


def test_no_rows_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0, "x", "x")], SCHEMA)
    assert mine_hard_negatives(frame, lambda i: i == 2).count() == 0
    assert mine_hard_negatives(frame.where("false"), lambda i: i == 1).count() == 0


@pytest.mark.parametrize("dimensions,largest", [(1, 1), (64, 256), (3000, 100_000), (7, 10**8)])
def test_products_are_exact(dimensions, largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest, (5, dimensions), endpoint=True) for _ in range(2))
    a[0], b[0], b[1] = largest, largest, -largest
    arithmetic = ResidueProduct(dimensions, largest)
    assert (arithmetic.scores(arithmetic.residues(a), arithmetic.residues(b)) == a @ b.T).all()


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(ValueError, match="64 bits"):
        ResidueProduct(64, 1 << 40)
