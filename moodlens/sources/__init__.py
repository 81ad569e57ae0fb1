"""Declared schemas, table readers and writers for the workload's inputs and outputs."""
