"""Job entry points: each function takes a SparkSession and the folder of landed tables.

``wellness``, ``activities``, ``feed_sync``, ``plans`` and ``exports`` hold one
function per job, ``job(spark, root, **params) -> DataFrame``. Jobs read the
landed tables under ``root``, compose the operators of ``paceline.sources``,
``paceline.operators`` and ``paceline.plans``, and (for ingest, publish and
export jobs) write their tables as new versions before returning them.
"""
