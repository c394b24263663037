"""Room occupancy estimation from Wi-Fi probe requests with Apache Spark."""

__version__ = "0.1.0"
