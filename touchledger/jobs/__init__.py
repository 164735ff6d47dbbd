"""Scheduler entry points: batch jobs that read input paths and write reports or tables."""
