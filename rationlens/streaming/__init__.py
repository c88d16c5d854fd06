"""Structured Streaming jobs for incoming reports and uploads.

Each job streams an input table and stores its output tables and checkpoints under ``root``. By default it processes
all available data and returns the cumulative result; a later call with the same ``root`` resumes from there. With an
``interval`` it keeps running. Reports can arrive years late and must not be dropped, so no job sets a watermark.
"""
