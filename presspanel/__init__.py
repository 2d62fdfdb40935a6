"""Spark-native preparation of press-archive exports and panel-survey waves.

Two families of jobs share this package:

* article jobs turn paragraph rows of bulk archive exports into a typed article
  table and report on sections, boilerplate, dates and repeated text;
* panel jobs join survey waves, audit and repair their value labels, reshape
  them to a long panel and report ratings and response times per wave.

Every job is a composition of DataFrame operations; see ``presspanel.jobs`` for
the runnable entry points, which take a SparkSession and a folder of tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
