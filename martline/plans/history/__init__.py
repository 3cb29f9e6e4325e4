"""Jobs that load, query, repair and analyse SCD Type 2 histories."""
