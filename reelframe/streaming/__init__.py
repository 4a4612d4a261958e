"""Structured Streaming jobs: resumable keyed ingest, running class counts and item flattening.

Each job reads a table folder as a file stream, writes through a
checkpoint under the session's shared checkpoint folder and runs with an
``availableNow`` trigger, so a rerun resumes where the last one stopped and
processes only new files.
"""
