"""Runners: read the tables under a folder and run one operator over them.

Each runner takes ``(spark, root)`` plus keyword parameters with documented defaults and
returns a lazy DataFrame; nothing is collected.
"""
