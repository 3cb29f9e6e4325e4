"""Storage layer: input tables, the landing zone, table stores and their run logs, and shared scratch space."""
