"""Structured Streaming jobs: continuous ingest, preparation, counts and serving.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (the file sink's log, or a folder per batch id that
a rerun of the same batch replaces), so a stop and a restart neither lose
nor repeat rows.  ``trigger(availableNow=True)`` processes what has arrived
and stops; the same code runs continuously with a processing-time trigger.
"""
