"""Spark-native operators and jobs for the tabular classification lifecycle.

Raw passenger-style tables are cleaned and featurised, a random forest is
tuned by cross-validation, scored records are validated and answered in
batches or streams, drift is tested with a distributed two-sample
Kolmogorov-Smirnov test, and models are retrained and promoted.  Every step
is a DataFrame-to-DataFrame function so that no table has to fit on one
machine.
"""

__version__ = "0.1.0"
