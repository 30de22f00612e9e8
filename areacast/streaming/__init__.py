"""Structured Streaming jobs that update workspace tables as releases arrive.

Corrections can arrive years late, so the jobs use no watermarks and never drop late data. Each job
stores its checkpoint in the workspace and resumes from it on restart.
"""
