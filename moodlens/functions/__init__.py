"""Column expressions: every function maps Columns to a Column and stays inside the JVM
unless its docstring says it runs as an Arrow-batched lookup."""
