"""Hard-negative mining against brute force over all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.hard_negatives import mine_hard_negatives

TABLE = "vec_id bigint, embedding array<double>, label int, score string"


def brute_force(rows, k):
    known = [(i, [int(np.floor(x * 256)) for x in v], label) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, asked, own in {r[0]: r for r in known if r[0] % 10 == 0}.values():
        scores = sorted((-sum(x * y for x, y in zip(v, asked)), i, label) for i, v, label in known if i != a and len(v) == len(asked))
        for best, positive, _ in [s for s in scores if s[2] == own][:k]:
            fit = [s for s in scores if s[2] != own and 80 * -best <= 100 * -s[0] <= 100 * -best][:k]
            out += [(a, positive, rank, i, -best, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 2 ** 21])
def test_equals_brute_force(spark, scale):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) * scale for x in rng.normal(size=4)], int(rng.integers(0, 3)), "x") for i in range(200)]
    rows += [(200 + i, rows[10][1], i % 3, "x") for i in range(12)]
    rows += [(300, None, 1, "x"), (310, [1.0], None, "x"), (320, [float("nan")] * 4, 0, "x"), (330, [None] * 4, 0, "x"),
             (340, [1.0], 0, "x"), (341, [1.0], 0, "x"), (342, [0.9], 1, "x"), (None, [1.0] * 4, 0, "x"), (350, [], 0, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, TABLE), F.col("vec_id") % 10 == 0, block_rows=50).collect()
    want = brute_force(rows, 5)
    assert sorted(map(tuple, got)) == want and len(want) > 100


def test_empty_tables_and_single_classes_have_no_negatives(spark):
    for rows in ([], [(i, [1.0, 2.0], 1, "x") for i in range(20)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, TABLE), F.col("vec_id") % 10 == 0).count() == 0
