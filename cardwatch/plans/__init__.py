"""Multi-step jobs that write tables: loads, mart partitions, retention, compaction."""
