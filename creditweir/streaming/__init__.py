"""Structured Streaming jobs.

Each job provides a ``DataStreamWriter`` with its sink and checkpoint configured. Pass it to
``runner.run_streams`` to process the available data or to run continuously.

Each job class stores its tables and checkpoints under its ``root`` directory.

No job sets a watermark: events can arrive months late and must still be processed.
"""
