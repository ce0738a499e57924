"""Hosts: daily metrics, cumulative date lists and reduced monthly arrays."""
