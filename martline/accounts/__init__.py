"""Read account snapshots and load them into an SCD Type 2 history."""
