"""Job-status event analytics, in batch over a message table or as Structured Streaming."""
