"""Structured Streaming jobs that incrementally update tables as files, case rows and revisions arrive.

Each job takes a stream and returns a ``DataStreamWriter`` checkpointed alongside its output. Start it with any
trigger, or pass it to ``runner.run_available_now``. No job uses a watermark, because reports can arrive months late.
"""
