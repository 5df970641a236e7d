"""courtline: a PySpark analytics engine for basketball box-score feeds.

The library cleans raw team and player feeds, resolves team names to codes,
derives shooting and per-36 metrics, publishes a star schema, rolls games up
into team-season style features, clusters playing styles with MLlib and
reports trends, leaders, outliers and data-quality checks.

Every step is a plain ``DataFrame -> DataFrame`` function so that jobs compose
with ``DataFrame.transform`` and Catalyst sees one declarative plan.
"""

__version__ = "0.1.0"
