"""Approximate aggregations using small mergeable sketches, where an exact result would require a full shuffle."""
