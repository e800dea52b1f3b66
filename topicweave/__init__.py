"""Join, deduplicate, replay and export message topics and tables with Spark."""

__version__ = "0.1.0"
