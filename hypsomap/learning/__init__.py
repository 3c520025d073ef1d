"""Lightweight terrain and traffic models.

Spark aggregates the data into fixed-size statistics, the model is fitted to those, and Spark runs inference.
"""
