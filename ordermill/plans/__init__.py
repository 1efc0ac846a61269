"""Batch jobs that modify the warehouse, composed from the operators."""
