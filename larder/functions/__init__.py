"""Business rules as column expressions, shared by batch and streaming jobs.

Building an expression costs one JVM call per node, so large expressions are cached.
"""
