"""Load, audit and analyse national exam microdata with Apache Spark."""

__version__ = "0.3.0"
