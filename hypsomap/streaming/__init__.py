"""Structured Streaming jobs that update tables incrementally.

Each job processes the available input in about ``batches`` micro-batches and returns its table. Rerunning with
the same ``output`` resumes from the checkpoint. With ``follow_seconds``, the job keeps running and polls for new
files at that interval. Late data is never dropped, and results do not depend on micro-batch boundaries.
"""
