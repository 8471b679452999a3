"""Structured Streaming jobs over landed tables.

Each job reads a landed table as a file stream, keeps its progress (and any
aggregation state) in a checkpoint, and merges every micro-batch into a stored
table by its key.  A batch that comes again after a restart changes nothing.
Readers always see the table as of a whole batch (:mod:`vitalis.operators.parts`).
"""
