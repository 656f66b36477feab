"""Streaming jobs that update a table as files arrive in a directory.

The jobs do not use watermarks, because late rows must never be dropped. State is therefore kept small: at most the
IDs seen so far. Results do not depend on micro-batch boundaries, arrival order or restarts.
"""
