"""ordgrove: categorical and ordinal modelling on Spark DataFrames.

The package grows multiway decision trees and bagged forests over categorical
features, fits cumulative-link (ordinal) regression models with linear or
latent-factor scores, and provides the statistics, sampling, ingestion and
streaming jobs around them.  Every operator is a function from DataFrames to
DataFrames; models are stored as tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
