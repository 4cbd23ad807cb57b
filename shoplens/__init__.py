"""shoplens: online-shop analytics as Spark DataFrame jobs.

The shop's stores (orders, catalog, inventory, spec documents, clickstream)
are read as typed DataFrames. Every operator is a function from DataFrames to
a DataFrame, so Catalyst sees one logical plan per job and can push filters
into the Parquet scans, prune columns and pick join strategies by size.

Subpackages:

* ``sources``   -- declared schemas, typed scans, snapshot writers, JDBC.
* ``functions`` -- column expressions shared by operators (payloads, time,
  money, event de-duplication).
* ``operators`` -- business queries, graph builders, cart replay, checkout,
  stock, data quality and analytics.
* ``plans``     -- multi-step jobs that write tables (orders from activity,
  returns and restock, graph export, validation, ingest, spec refresh).
* ``streaming`` -- Structured Streaming twins of the event-driven operators.
"""

from shoplens.session import build_session, work_root

__all__ = ["build_session", "work_root"]
