"""Structured Streaming jobs.

Offline terminals report sales up to ten days late and exports can contain duplicates arbitrarily
far apart, but every sale must be counted exactly once. A watermark could therefore never safely
evict state, so the jobs keep their state in tables instead of a state store. Each micro-batch
reads only the id and time ranges it affects and writes only its changes. Old batches are compacted
as new ones arrive, so the number of folders a batch reads grows logarithmically with the history.
"""
