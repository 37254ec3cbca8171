"""Spark ML stages for the churn model, and model selection over arbitrary classifiers.

The stages compose with built-in Spark stages in a ``Pipeline``. A fitted ``PipelineModel`` is saved
and loaded as a single unit that transforms a bundle's raw records into an outreach list.
"""
