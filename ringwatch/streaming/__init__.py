"""Structured Streaming jobs over the call and note topics and the note folders.

Each job takes a streaming DataFrame (or a folder to watch), writes to a sink
with a checkpoint, and can be stopped and restarted from that checkpoint
without losing or repeating output.
"""
