"""Hit log jobs: sessionization and small-file compaction."""
