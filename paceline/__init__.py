"""paceline: fitness and wellness analytics for many athletes on Apache Spark.

The package turns landed wearable exports (wellness records, decoded activity
files) and activity-feed pages into typed tables, keeps them current with
incremental merges and Structured Streaming, reconciles workouts recorded by
two sources, and computes trends, calendars, training volume and training-plan
tables. Every public function is a plain ``DataFrame -> DataFrame``
transformation built from native Spark expressions; I/O sits in ``sources``,
``sinks`` and the ``jobs`` entry points.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
