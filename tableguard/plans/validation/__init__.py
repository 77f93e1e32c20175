"""Jobs that validate tables and proposed changes against key, check and width constraints."""
