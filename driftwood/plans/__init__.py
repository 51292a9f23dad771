"""Domain transformations: each takes and returns DataFrames."""
