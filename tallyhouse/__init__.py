"""Generate, reconcile, audit and report on retail and marketplace data with Apache Spark."""

__version__ = "0.1.0"
