"""Datasets of the claims pipeline, each a function of DataFrames."""
