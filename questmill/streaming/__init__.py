"""Structured Streaming jobs over save files, save uploads and icon requests.

Each job is a :class:`~questmill.streaming.job.StreamJob` that reads from a landing directory and
can be run with :func:`~questmill.streaming.live.follow`. The entry points backfill a job by
replaying a stored table through it.
"""
