"""Batch jobs that process deliveries through the bronze, silver and gold layers."""
