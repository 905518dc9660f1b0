"""Daily high/low temperature series as Spark DataFrame operators.

Raw weather-service responses are landed as bronze documents, refined into a
typed, deduplicated silver daily table, and rolled up into gold tables and
reports.  Every operator takes and returns DataFrames; input and output paths
are arguments.
"""

__version__ = "0.1.0"
