"""Jobs that replay queued operations in order, each against the state left by earlier ones."""
