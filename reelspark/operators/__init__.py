"""Domain-agnostic distributed operators that are robust to key skew."""
