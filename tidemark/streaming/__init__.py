"""Incremental bar jobs on Structured Streaming: quarantine, bar-store upserts, and
quarterly rates and latest quotes kept current as rows land."""
