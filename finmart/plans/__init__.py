"""Jobs: the operators wired to stored tables, runnable as ``(spark, root)``.

Each job reads the tables under a folder (``root``), runs one report or load
for all tenants, writes what the load requires into a new run folder, and
returns the resulting DataFrame.
"""
