"""Batch jobs that read their inputs, apply the query plans and publish their output atomically."""
