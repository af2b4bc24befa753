"""mercato: marketplace analytics on Spark DataFrames.

Loading and validating marketplace exports, sales and customer reports,
basket recommendations, and an inventory ledger, in batch or as streams.
"""

__version__ = "0.1.0"
