"""tidemark: keyed, ordered event processing on Spark.

Composable ``DataFrame -> DataFrame`` operators for parsing text, keyed and
rolling aggregates, time and count windows, event-time watermarks, alerts and
user-defined per-key processing. Every operator is written against the
DataFrame API so Catalyst plans it; order-sensitive operators take an explicit
arrival column (``seq``) because DataFrames carry no order of their own.
"""

__version__ = "0.1.0"
