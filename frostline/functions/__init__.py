"""Column-level building blocks: domain constants, rounding, product limits, settings."""
