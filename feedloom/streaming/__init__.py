"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes a streaming DataFrame and a root directory for its checkpoint and tables. When restarted on the same
directory, it resumes without losing or duplicating rows. Publishers can deliver data days late and those rows must
still be counted, so no job uses a watermark.
"""
