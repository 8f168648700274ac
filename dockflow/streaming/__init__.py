"""Structured Streaming jobs that process input files as they arrive.

Late records are never dropped, so there are no watermarks. Each job takes ``output``, the folder for its tables
and checkpoint, and ``pace``, its trigger configuration. By default a job processes all available input and
returns its result; rerunning it with the same ``output`` resumes from the checkpoint.
"""
