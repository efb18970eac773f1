"""The workloads, each a set of DataFrame jobs over the league tables."""
