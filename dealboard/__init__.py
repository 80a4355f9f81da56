"""Merchant booking analytics on Spark.

Turns raw deal and reservation booking logs into daily and monthly fact tables
per business, place and offer, keeps those facts in a partitioned store that can
be refreshed, backfilled or streamed into safely, and produces name-enriched,
nested merchant reports from them.
"""

__version__ = "0.1.0"
