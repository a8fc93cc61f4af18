"""Spark-native preparation, profiling and modelling of housing-district tables.

Every operator takes and returns Spark DataFrames; passes over rows run on
executors, and the driver only ever holds statistics, small vocabularies and
model parameters whose size does not grow with the data.
"""

__version__ = "0.1.0"
