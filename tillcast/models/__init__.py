"""Boosted-tree horizon models: growing trees, training on Spark, versions."""
