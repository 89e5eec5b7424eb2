"""Approximate statistics against exact values computed independently with pandas."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import monitoring
from ledgerflow.sources.tables import read_table


def _pandas(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_contacts_within_five_percent(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.source, r.day): (r.leads, r.distinct_contacts)
           for r in monitoring.approx_distinct_contacts(read_table(spark, root, "leads")).collect()}
    df = _pandas(root, "leads")
    df["day"] = df["created_at"].dt.date
    digits = df["contact_number"].fillna("").str.replace(r"\D", "", regex=True).str[-10:]
    df["key"] = digits.where(digits != "", None)
    assert len(got) == df.groupby(["source", "day"], dropna=False).ngroups
    for (source, day), g in df.groupby(["source", "day"], dropna=False):
        leads, est = got[(source, day)]
        exact = g["key"].dropna().nunique()
        assert leads == len(g)
        assert abs(est - exact) <= 0.05 * exact


def _exact_quantile(values, q):
    v = np.sort(np.asarray(values, dtype=float))
    k = max(1, math.ceil(q * len(v)))
    return v[k - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invoice_quantiles_within_five_percent(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.item: r for r in monitoring.approx_invoice_quantiles(read_table(spark, root, "invoices")).collect()}
    df = _pandas(root, "invoices")
    df = df[(df["status"] == "Approved") & df["grand_total"].notna()].copy()
    item = df["service_type"].fillna("").str.strip(" ")
    df["item"] = item.where(item != "", "Other")
    assert set(got) == set(df["item"])
    for name, g in df.groupby("item"):
        r = got[name]
        assert r.invoices == len(g)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            exact = _exact_quantile(g["grand_total"], q)
            assert abs(est - exact) <= 0.05 * abs(exact)
