"""Clean, audit and report on delimited trade records with Apache Spark."""

__version__ = "0.1.0"
