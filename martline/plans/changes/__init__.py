"""Change feed inspection and merge impact analysis."""
