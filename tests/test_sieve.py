"""Rows sorted out before a join: none that it needs may be missing."""

from ledgerflow.operators.sieve import sieve


def test_all_wanted_rows_pass_and_hardly_any_other(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id")
    wanted = spark.range(0, 20_000, 100).selectExpr("id AS key").where("key > 0")
    near, far = (sieve(rows, "key", wanted, matching) for matching in (True, False))
    assert near.columns == rows.columns
    passed = {r.id for r in near.collect()}
    assert set(range(100, 20_000, 100)) <= passed and len(passed) < 250
    assert sorted([*passed, *(r.id for r in far.collect())]) == list(range(20_000))
    assert sieve(rows, "key", wanted.limit(0)).count() == 0 and sieve(rows, "key", wanted.limit(0), matching=False).count() == 20_000
