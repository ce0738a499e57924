"""Cross-domain maintenance entry points: the daily activity refresh and the full rebuild."""
