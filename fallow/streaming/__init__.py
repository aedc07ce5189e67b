"""Streaming jobs that maintain tables from the audit stream.

A login that arrives weeks late must still prevent the user from being deactivated, so none of these
jobs sets a watermark. Spark's state store holds only state that is bounded per user; state that grows
with the number of events is stored in sorted or partitioned tables. Each job records the settings
that its stored state depends on, and raises an error if resumed with different settings.
"""
