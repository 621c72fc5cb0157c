"""Column expressions using Spark built-ins: JSON variants, strict casts and free-text parsing."""
