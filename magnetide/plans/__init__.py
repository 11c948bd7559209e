"""Batch jobs that compute a data product, persist it and produce a run report."""
