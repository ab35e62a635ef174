"""Streaming versions of the jobs with unbounded input.

Each `start_` function takes a stream and an output directory and returns its running queries. All progress is
checkpointed there, so restarting with the same directory resumes exactly where the job stopped.
"""
