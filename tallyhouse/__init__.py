"""A marketing-attribution and product-sales warehouse on PySpark."""

__version__ = "0.1.0"
