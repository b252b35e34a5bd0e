"""Case-delay analytics on Spark: clean case tables, label late cases, build
features, score and explain boosted-tree models, and evaluate them by slice."""

__version__ = "0.1.0"
