"""Scoring models. Features are built with Spark aggregations and models are fitted with MLlib.

Each model sees only data from before its cutoff, which prevents leakage of future data.
"""
