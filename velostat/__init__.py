"""Bike-share availability warehouse on Spark.

Raw station feeds and the commune register are conformed into dated history
tables, a star schema of stations, cities and availability readings, and a
set of reports over them. Every step is a DataFrame plan; I/O happens only in
``velostat.sources`` and ``velostat.plans.pipeline``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
