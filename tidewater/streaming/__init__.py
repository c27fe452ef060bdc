"""Structured Streaming jobs: the topic-to-table consumer, catch-up runs, the
page producer, stream dedup and windowed monitors.  All are checkpointed and
write through ``foreachBatch`` so that a replayed batch replaces its output."""
