"""Structured Streaming jobs: live congestion labels, the lockout replay, capture intake
and the scoring drain.

Each job reads a table folder as a file stream, keeps its state in the checkpoint folder
it is given and writes every micro-batch idempotently (a batch that is replayed after a
failure overwrites its own output), so a stop and restart neither loses nor doubles rows.
"""
