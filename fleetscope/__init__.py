"""fleetscope: monitoring analytics for fleets of GPU inference servers on Spark.

Telemetry files are parsed under a fixed schema, screened, rolled up per
micro-batch into history, summarised per node with a health score, and served as
live views, rankings, reports, alerts and chart series - all as DataFrame jobs
that run the same in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
