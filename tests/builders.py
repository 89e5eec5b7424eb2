"""Small typed tables for worked cases: rows give some columns, the rest are NULL."""

from __future__ import annotations

from ledgerflow.sources.tables import schema


def table(spark, name, rows):
    s = schema(name)
    data = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(data, s)
