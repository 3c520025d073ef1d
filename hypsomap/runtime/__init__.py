"""Sessions, shared working storage and the bridge from DataFrames to NumPy code in tasks."""
