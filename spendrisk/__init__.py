"""Forecast-risk analytics on Spark.

Predicts which supply-chain spend forecasts will miss and explains why: typed
ingest of forecast revisions and supplier attributes, leakage-safe features,
a chronological event split, PCA factor selection with a straight-line model,
a class-balanced logistic model, evaluation, and risk analytics over scored
rows for programme directors, commercial managers, finance and project controls.

Every job is a DataFrame plan; only small statistics (medians, covariance
matrices, vocabularies, coefficients) ever reach the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
