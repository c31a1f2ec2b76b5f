"""gridmetrics: half-hourly electricity-grid carbon intensity and fuel-mix analytics on Spark.

The library turns raw feed responses and loaded raw tables into validated
zones, staged Parquet, a star schema (date, region and fuel dimensions with
two half-hourly facts) and daily marts, with data-quality checks at every
layer.  Every step is a DataFrame transformation so that Catalyst plans it
and the work spreads over the cluster.
"""

__version__ = "0.1.0"
