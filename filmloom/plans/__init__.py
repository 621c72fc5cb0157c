"""Film business logic as DataFrame transformations that do not read or write tables."""
