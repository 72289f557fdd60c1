"""A PySpark data lake for taxi rides: CSV files to a topic, topic to silver, silver to gold."""

__version__ = "0.1.0"
