"""Larder: meal-demand analytics and waste-risk scoring on Apache Spark."""

__version__ = "0.1.0"
