"""Dimensional modelling on PySpark: cumulative tables, SCD Type 2 histories, activity date lists, facts and graphs."""

__version__ = "0.1.0"
