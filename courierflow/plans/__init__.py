"""Jobs: each reads the tables of a data folder, applies operators and returns a DataFrame."""
