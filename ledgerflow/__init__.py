"""ledgerflow: billing and sales-lead analytics as Spark DataFrame and Structured Streaming jobs.

Every job is a plain function from DataFrames to DataFrames. ``ledgerflow.jobs`` binds each job to
its input tables under one root folder, so that ``jobs.<name>(spark, root)`` runs it end to end.
"""

__all__ = ["jobs"]
