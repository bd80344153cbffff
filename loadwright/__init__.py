"""loadwright: warehouse loading on Spark.

Slowly changing dimensions (Types 1, 2, 3 and 6), staging and
integration loads, file ingestion, row hashes, surrogate keys, checks and
an audit trail, all as DataFrame plans on stock Apache Spark.
"""

__version__ = "0.1.0"
