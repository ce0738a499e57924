"""Data modelling patterns implemented as domain-agnostic DataFrame transformations."""
