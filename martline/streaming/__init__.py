"""Jobs that load a feed into a store with exactly-once semantics, on a schedule or on demand."""
