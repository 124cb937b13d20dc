"""Structured Streaming jobs.

Each job reads its input table as a file stream and writes its checkpoint and tables to `output_dir`. By default
it processes all available data, stops, and returns its current output table. Rerunning with the same folder
processes only new files. Pass `pace=Pace(every="1 minute")` to keep the job running.
"""

from fitloom.streaming.concrete import update_regression
from fitloom.streaming.heart import ingest_exams
from fitloom.streaming.passengers import daily_profile, latest_features
from fitloom.streaming.pulsar import score_candidates

__all__ = [
    "daily_profile",
    "ingest_exams",
    "latest_features",
    "score_candidates",
    "update_regression",
]
