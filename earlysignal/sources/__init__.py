"""Readers of the course tables and helpers for the shared storage folder."""

from earlysignal.sources.tables import CourseTables, load_course_tables, load_table
from earlysignal.sources.storage import shared_dir, new_run_dir

__all__ = ["CourseTables", "load_course_tables", "load_table", "shared_dir", "new_run_dir"]
