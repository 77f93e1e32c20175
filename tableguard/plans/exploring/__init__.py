"""Exploratory queries on the staffing data, one for each SQL idiom that scripts rely on."""
