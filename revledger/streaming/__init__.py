"""Structured Streaming jobs over arriving loads.

Sources are the warehouse tables read with ``readStream``: new files under a
table's folder are picked up as they land. Sinks are idempotent, so a query
restarted from its checkpoint neither loses nor double counts rows.
"""
