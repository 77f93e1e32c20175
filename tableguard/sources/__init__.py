"""Read tables, publish them atomically, and materialize intermediate results."""
