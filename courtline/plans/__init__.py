"""Whole jobs: each composes operators into one plan and, where it is a job
that publishes data, writes its outputs.

Functions named ``*_job`` or ``run_*`` take ``(spark, tables_dir)`` - the
folder holding the feed tables - and return a DataFrame; the others take and
return DataFrames.
"""
