"""End-to-end jobs, with one package per data modality.

Each job takes DataFrames and an ``OutputStore``. The accompanying ``run_*`` entry points read the input from files,
and each package's ``queries`` module runs the jobs on the tables in a data directory.
"""
