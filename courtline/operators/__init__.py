"""Reusable DataFrame operators shared by the workloads."""
