"""Domain-agnostic DataFrame operators that take keys, patterns and limits as arguments."""
