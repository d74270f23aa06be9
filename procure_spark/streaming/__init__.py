"""Structured Streaming jobs. They accept arbitrarily late data, so none uses a watermark."""
