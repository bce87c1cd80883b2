"""Structured Streaming jobs that update tables as files arrive in a landing directory.

No job uses a watermark, because late-arriving sales must always be counted. Each job checkpoints
its progress and commits every micro-batch under a unique name, giving exactly-once results across
restarts. A stream blocks while a batch job holds the write lock on its target table.
"""
