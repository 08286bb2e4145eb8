"""tillcast: retail demand analytics and multi-horizon forecasting on Spark.

Sales records become a dense daily store-item panel, lag and rolling features,
naive and boosted-tree forecasts, and reports on demand drivers and data
quality. Every job is a DataFrame plan; see the README for the job list.
"""

__version__ = "0.1.0"
