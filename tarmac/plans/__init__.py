"""Models, marts, reports and checks: each a function from DataFrames to a DataFrame."""
