"""Actors: cumulative film histories, quality classes and their SCD2 history."""
