"""Training, persistence and inference for text models, from DataFrames and SQL."""
