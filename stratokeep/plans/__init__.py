"""Batch jobs: each reads its inputs, applies operators and writes a plan or a report."""
