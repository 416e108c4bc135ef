"""Structured Streaming jobs that keep stored tables current as deliveries
arrive.  Each micro-batch is merged with ``foreachBatch`` into versioned
parquet tables (see :mod:`panelcast.sources.stored`): batch ``k`` always
reads the newest version at most ``k`` and writes version ``k + 1``, so a
batch replayed after a failure rewrites the same version with the same
content, and a restart from the checkpoint neither loses nor repeats work."""
