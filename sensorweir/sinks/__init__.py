"""Table sinks that remain readable when a write is interrupted."""
