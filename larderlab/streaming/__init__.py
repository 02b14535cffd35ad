"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes all available input, stops, and returns its table. When restarted with the same
``output_dir``, after either success or failure, it resumes from its checkpoint with exactly-once
semantics. ``files_per_batch`` limits the size of a micro-batch.
"""
