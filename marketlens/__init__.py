"""marketlens: an e-commerce analytics engine built on Spark DataFrames.

The package turns five raw marketplace tables (customers, products, orders,
order lines and payments) into a clean zone, a star schema with a price-history
product dimension, an RFM-segmented customer dimension, a calendar and a
partitioned sales fact; it answers sales reports and dashboard measures and
trains a late-delivery classifier.  Every transform is a function of
DataFrames, so Catalyst plans each job as a whole.

Layout:

- ``sources``   declared schemas, readers and writers, the catalog
- ``functions`` column expressions shared by many jobs
- ``operators`` generic building blocks: deterministic de-duplication,
  distributed global ranking, type-2 history, point-in-time lookup
- ``plans``     the business jobs, each ``(spark, source_dir) -> DataFrame``
- ``streaming`` incremental versions of the cleaning and history jobs
"""

__version__ = "0.1.0"
