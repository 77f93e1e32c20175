"""Jobs that load the stored tables from upstream tables with no key constraints."""
