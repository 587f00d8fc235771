"""feedmart: monthly customer and order feeds turned into a star schema on Spark.

Each client business sends, every month, comma-separated text files with one
line per customer (order count and payment sum for the month). feedmart
resolves re-delivered files, gates every line against the client's format
rules, quarantines rejects, stages accepted lines into one typed schema,
keeps an insert-only customer dimension, stores monthly order facts and
builds a per-customer activity mart for a recommender system. Everything is
expressed with DataFrames and built-in Spark SQL expressions.
"""

__version__ = "0.1.0"
