"""Churn analytics and outreach targeting on Apache Spark."""
