"""Structured Streaming versions of the feed operators.

Every stream ends in the same state as its batch twin.  Progress lives in
a checkpoint folder; outputs written per micro-batch are named by batch id
and overwritten on replay, so a restart never counts or writes a change
twice.  Feeds are read as file streams; on a cluster the same code reads any
streaming source with the feed's schema.
"""
