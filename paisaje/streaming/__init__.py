"""Structured Streaming versions of the document jobs.

Documents are read as a file stream; aggregations keep their state in the
streaming state store and emit changed keys per micro-batch; a
``foreachBatch`` sink merges those rows into a versioned table keyed by the
aggregation key.  Each micro-batch writes its version folder and then an
atomic commit record named by the batch id, so a batch replayed after a
restart is recognised and skipped: no row is lost or counted twice.
"""
