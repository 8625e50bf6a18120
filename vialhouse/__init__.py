"""A Spark warehouse for vaccination campaign open data, from raw CSV feeds to data marts."""

__version__ = "0.1.0"
