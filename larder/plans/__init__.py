"""Batch jobs that combine operators and models and persist the results."""
