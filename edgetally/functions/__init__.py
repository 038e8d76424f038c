"""Column expressions shared by all jobs. All are evaluated natively in the JVM.

Columns are immutable and cost one JVM call per node to build, so large static expressions are cached.
"""
