"""paddock: a Spark-native refresh and analytics engine for motor-racing championship history.

Raw landing files become typed raw tables, cleaned staging views, stored analytical marts and a
data-quality report. Every transformation is a DataFrame plan made of built-in Spark expressions,
so the same code runs on a laptop session or a large cluster.
"""

__version__ = "0.1.0"
