"""Structured Streaming forms of the stateful jobs.

Each stream reads a table folder as new files land, keeps its progress in a
checkpoint under the shared folder, and writes results idempotently per
micro-batch, so a restart from the checkpoint neither loses nor repeats work.
"""
