"""Triggered streaming jobs: each run processes the available data, commits the changes and stops.

No watermarks are used, because games can arrive months late and must still be counted.
"""
