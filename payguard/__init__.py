"""payguard: transaction-risk analytics on Spark.

Load and normalise payment feeds, derive per-payment, per-account and running-history
features, encode categories, sample imbalanced data, train and score Spark ML classifiers,
choose decision thresholds, measure data, label and model drift, fold prediction and job
logs with late labels, and summarise data for exploration. Every operator is a function
from DataFrame to DataFrame built on native Spark columns; the jobs in ``payguard.plans``
read the project tables from a folder and return result DataFrames.
"""

__version__ = "0.1.0"
