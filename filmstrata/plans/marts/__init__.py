"""Gold-layer data marts and their reports, with one module per subject area."""
