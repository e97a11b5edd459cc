"""tickmill: market-data pipeline on Spark.

Raw trade frames and polled quotes are validated, parsed and deduplicated
into a Bronze JSON Lines log, aggregated into one-minute Silver bars,
modelled as a star schema (Gold) and checked for integrity and price
anomalies. Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
