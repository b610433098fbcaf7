"""Structured Streaming jobs. Each reads its input as a file stream with a fixed schema, keeps
its progress in a checkpoint folder next to the table it maintains, and runs with an
availableNow trigger (process what has landed, then stop); the same functions run continuously
with any other trigger."""
