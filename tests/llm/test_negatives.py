import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, bucket string"


def plain_search(rows, is_anchor, scale=256):
    usable = [(i, np.array([math.floor(scale * x) for x in v], dtype=np.int64), label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor_id, vector, label in usable:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-int(vector @ v), i, l == label) for i, v, l in usable if i != anchor_id and len(v) == len(vector))
        for positive, positive_id, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found |= {(anchor_id, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    made = [(i, [float(x) for x in (centres[i % 6] + 0.4 * rng.normal(size=8)) * (1 + i % 3)], (i // 5) % 4) for i in range(300)]
    made += [(400 + i, made[10][1], i % 4) for i in range(60)]  # one very common vector
    return made + [(500, None, 1), (510, [], 1), (520, [1.0, None] * 4, 1), (530, [1.0, float("nan")] * 4, 1), (540, [1.0] * 8, None),
                   (550, [0.0] * 8, 1), (560, [1.0, 2.0], 1), (561, [1.0, 2.1], 1), (562, [1.0, 1.9], 2), (570, [-1.0] * 8, 9)]


@pytest.mark.parametrize("sizes", [{}, {"bucket_rows": 40, "anchor_rows": 7}])
def test_search_equals_a_plain_one(spark, rows, sizes):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **sizes).collect()
    want = plain_search(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_pruning_loses_no_candidate():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(size=(3000, 6)) * rng.uniform(0.5, 1, (3000, 1))).astype(np.int64)
    bucket, pruned = negatives.Bucket(vectors), 0
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        for least in np.quantile(scores, [0.5, 0.9, 0.99, 1]):
            found = bucket.candidates(anchor, float(least))
            assert set(np.flatnonzero(scores >= least)) <= set(found)
            pruned += len(vectors) - len(found)
    assert pruned > 0.2 * 160 * len(vectors)
