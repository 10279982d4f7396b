"""finmart: multi-tenant finance ETL and BI reports as Spark DataFrame jobs.

Landed JSON pages from an accounting API flow into a change-detecting staging
table, then into a star schema (three dimensions, two facts), and finally into
cash-flow, aging, income-statement, KPI and ranking reports. Every operator
handles all tenants at once: ``empresa_id`` is part of every key, so a
per-tenant ``LIMIT`` becomes a per-tenant top-k and a per-tenant ``WHERE``
becomes an optional filter.
"""

__version__ = "0.1.0"
