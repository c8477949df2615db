"""Structured Streaming jobs. None uses a watermark, so late-arriving data is never dropped."""
