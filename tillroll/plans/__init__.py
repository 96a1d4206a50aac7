"""Batch jobs that combine sources and operators and publish the results."""
