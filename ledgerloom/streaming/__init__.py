"""Structured Streaming jobs over file sources: the filing queue and the progress log.

Every sink is written from ``foreachBatch`` into a folder named by the batch
id, replacing that folder, so a micro-batch replayed after a failure writes
the same files again instead of duplicating them.  The stream checkpoint
records which input files were consumed, so a restart rereads no input.
"""
