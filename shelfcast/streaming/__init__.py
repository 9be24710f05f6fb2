"""Structured Streaming jobs that incrementally update tables as loads, uploads and pages arrive.

These jobs accept arbitrarily late data, so they use no watermark. Their results are independent of arrival order,
batch boundaries, restarts and batch replays.
"""
