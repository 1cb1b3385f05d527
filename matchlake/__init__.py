"""A Spark lakehouse for football results and betting odds."""

__version__ = "0.1.0"
