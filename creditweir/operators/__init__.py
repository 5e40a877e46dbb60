"""Domain-agnostic DataFrame operators that tolerate key skew."""
