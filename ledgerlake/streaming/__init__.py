"""Structured Streaming jobs that keep the raw, refined, summary and dimension tables current.

Sources are file streams over the feed tables; each micro-batch is merged with the same
DataFrame operators as the batch jobs inside `foreachBatch`. Progress lives in the stream's
checkpoint, and every table write is keyed by the micro-batch id, so a restart that replays a
micro-batch rewrites the same data instead of adding it again.
"""
