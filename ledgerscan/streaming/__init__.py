"""Streaming counterparts of the batch jobs, each incrementally updating an output table.

Payments can arrive weeks late and must still be counted, so no stream sets a watermark. Once a stream has caught
up, its table matches the batch result for the same input, regardless of batching, arrival order or restarts.
"""
