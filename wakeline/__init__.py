"""Vessel position analytics on Spark.

Position reports (AIS "pings") are read as DataFrames and processed with
Spark's own operators: windows for per-vessel sequences, grouped aggregates
for clusters and tracks, broadcast joins for the small port table, and
Structured Streaming for data that keeps arriving.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
