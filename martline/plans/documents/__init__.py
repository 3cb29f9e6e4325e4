"""Reports on the fields, data quality issues and duplicates in the raw JSON documents."""
