"""tableferry: move database tables with Spark and show that they arrived intact."""

__version__ = "0.1.0"
