"""Readers for the course tables and the positional CSV layouts."""

from coursecast.sources.tables import read_table, CourseTables, load_course_tables
from coursecast.sources.csv_layout import scan_labeled_csv, scan_unlabeled_csv, write_layout_csv

__all__ = [
    "read_table", "CourseTables", "load_course_tables",
    "scan_labeled_csv", "scan_unlabeled_csv", "write_layout_csv",
]
