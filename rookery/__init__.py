"""rookery: chess-game analytics on Apache Spark.

Raw PGN archives, finished-game feeds and live-game feeds become typed
bronze and silver tables, gold reports and rolling player profiles.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst sees whole plans and the same code serves tables
and micro-batches.
"""

__version__ = "0.1.0"
