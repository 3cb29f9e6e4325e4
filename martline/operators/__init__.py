"""Domain-agnostic DataFrame operators, all designed to tolerate heavy key skew."""
