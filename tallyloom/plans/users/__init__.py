"""Daily user activity, per browser or overall, represented as date lists and 32-bit bitmasks."""
