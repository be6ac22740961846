"""Chess archive loading, player ranking and game analytics on Apache Spark."""

__version__ = "0.1.0"
