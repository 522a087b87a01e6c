"""Structured Streaming jobs.

Each `start_` function takes a streaming DataFrame and a target directory for the job's output tables and
checkpoint. Restarting a job on the same directory resumes it without losing or duplicating rows.
No job sets a watermark, because data can arrive weeks late and every late row must still be processed.
"""
