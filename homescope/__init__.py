"""homescope: housing and local-area analytics on Spark.

The library matches household preferences to ZIP codes through a precomputed
prediction grid, compares each ZIP with its metro on census, housing, school,
accessibility and business measures, ranks ZIPs year by year, traces house
price trends and lists each ZIP's homes and top-rated businesses.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL functions, so Catalyst plans and distributes the work.
``homescope.jobs`` wires the operators to tables stored under one folder.
"""

__version__ = "0.1.0"
