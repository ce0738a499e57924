"""Data quality audits of the raw sources: primary keys, value domains and foreign keys."""
