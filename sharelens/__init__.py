"""Retail market-share analytics on Spark.

The library reads raw store, product and sale-line tables, profiles and cleans
them, builds a star schema with repeatable gap-free surrogate keys and derives
the dashboard tables that answer one question: what share of revenue does the
focal company hold against the rival chain and independent pharmacies, overall,
per product, per territory and per month.

Every operation is a function from DataFrames to a DataFrame built from
Spark's own operators, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation and broadcast joins itself.

Sub-packages:

* ``functions``  column rules: trimming, number and date parsing, segments,
  safe percentages.
* ``sources``    readers of the raw tables and of landed CSV lines.
* ``operators``  generic table operators: gap-free ordered keys, top-k,
  deduplication, upserts, histograms, profiles.
* ``plans``      the retail model: typed sale lines, star schema, dashboard
  tables, analytics, data-quality reports, product history and the layered
  batch build.
* ``streaming``  Structured Streaming versions of the fact load, the monthly
  series and the landed-file ingest.
"""

from sharelens.settings import Labels

__all__ = ["Labels"]
