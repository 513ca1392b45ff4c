"""Shop, payment and page-view analytics for a local marketplace, built on PySpark."""

__version__ = "0.1.0"
