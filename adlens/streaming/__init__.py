"""Structured Streaming forms of the reports and profiles.

Every job reads the ad log as an unbounded file stream, keeps its progress
in a checkpoint folder so that a restart resumes without counting a row
twice, and writes its current result as batches arrive.
"""
