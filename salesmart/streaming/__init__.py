"""Structured Streaming jobs that keep the warehouse up to date.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` with its checkpoint location
set; the caller chooses the trigger and starts the query. Late data is never dropped. No watermark
can bound the resulting state, so it is kept in warehouse tables rather than in executor memory.
Every write is labelled with its batch id, which makes batch replays idempotent.
"""
