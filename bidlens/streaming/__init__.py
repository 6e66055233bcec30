"""Streaming versions of the jobs.

Stateful jobs merge each micro-batch into stored tables, updating only the affected keys and using
the same skew-safe operators as the batch jobs. After every batch the sink holds the exact result for
all rows so far: late rows update the result instead of being dropped, and nothing is buffered in
memory for a final flush. All steps are idempotent, so a batch that Spark replays after a restart
produces no duplicates.

State beyond one row per key is retained for a limited time; see :mod:`bidlens.streaming.memory`.
"""
