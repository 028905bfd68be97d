"""Fault-tolerant Structured Streaming jobs that restore event-time order."""
