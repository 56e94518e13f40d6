"""Batch jobs that read stored data, apply the operators and store the results. All can be rerun."""
