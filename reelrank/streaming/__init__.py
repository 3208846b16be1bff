"""Structured Streaming jobs over file streams of the input tables.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint under the output folder, and writes each micro-batch with
``foreachBatch`` under its batch id, or appends it to a table that is merged
when read.  Of a replayed batch only the latest run counts, so restarts
neither lose nor repeat rows.
"""
