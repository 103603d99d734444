"""Column functions: message-id keys, time buckets and text cleaning."""
