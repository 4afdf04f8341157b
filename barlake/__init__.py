"""A Spark data lake of daily price bars with bronze, silver and gold layers."""

__version__ = "0.1.0"
