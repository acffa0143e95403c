"""Structured Streaming versions of the incremental jobs.

Every stream reads files with a declared schema, keeps its checkpoint below
the shared folder, and writes through a sink that is safe to replay, so a
restart from the checkpoint never applies a micro-batch twice.
"""
