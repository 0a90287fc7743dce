"""cabcast: fare-prediction data work on Spark.

Turns cab ride requests and zone weather readings into hourly feature tables,
fits regularised linear fare models, scores them, compares model versions by
bootstrap and keeps the model history, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
