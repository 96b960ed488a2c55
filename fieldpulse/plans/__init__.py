"""Composite plans: the batch transform and the publishing jobs."""
