"""Games: the deduplicated box-score fact table and its reports."""
