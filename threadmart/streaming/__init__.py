"""Streaming jobs that incrementally update tables from file sources.

Late rows are never dropped, so a watermark could never evict state. State is therefore kept in
the stored tables that each micro-batch merges into, rather than in the executors' state stores.
"""
