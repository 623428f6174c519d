"""Streaming jobs that read a table's files and incrementally update a result table.

Each job stores its checkpoint alongside its tables in ``out_dir`` and resumes from it when
restarted with the same directory. No watermarks are used, because late data must never be dropped.
"""
