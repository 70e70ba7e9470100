"""Streaming jobs that incrementally update the study's tables and models.

Each job owns one folder for its checkpoint and output. Restarting it on the same folder resumes
from the checkpoint with exactly-once semantics.
"""
