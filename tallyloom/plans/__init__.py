"""Warehouse subject areas, one package each.

In each package, ``model`` defines the tables and their transformations, ``jobs`` loads them into the warehouse, and
``reports`` runs analytical queries on them. ``queries`` runs each job or report end to end on a source directory,
and ``sql`` provides independent reference queries for the expected results in DuckDB SQL.
"""
