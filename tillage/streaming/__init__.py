"""Structured Streaming forms of the batch jobs: checkpointed, exactly-once file sinks."""
