"""Table-level operators, one module per stage of the weekly jobs."""
