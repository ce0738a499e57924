"""I/O for raw sources, the warehouse and shared scratch storage."""
