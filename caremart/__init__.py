"""caremart: turn messy clinic deliveries into a checked, queryable star schema on Spark."""

__version__ = "0.1.0"
