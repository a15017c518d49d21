"""feedmart: data quality and dimensional marts for delimited retail sales feeds, on Spark."""

__version__ = "0.1.0"
