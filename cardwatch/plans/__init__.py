"""Whole jobs composed from the operators: the monitoring job, bounded and streaming."""
