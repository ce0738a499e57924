"""Players: cumulative season statistics, scoring classes and their SCD Type 2 history."""
