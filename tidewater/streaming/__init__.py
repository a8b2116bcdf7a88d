"""Jobs over sources read as streams (Structured Streaming).

Sources are folders that files land in; every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off. Sinks are
exactly-once: either Spark's file sink (its commit log records each batch)
or ``foreachBatch`` writes that replace the batch's own output when a batch
runs again after a failure.
"""
