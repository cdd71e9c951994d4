"""Jobs, grouped by subject area.

In each subject area, the modules take and return DataFrames, and ``raw`` refers to raw events. The ``queries`` module
binds them to the tables of a data directory, and the ``sql`` directory has plain SQL equivalents of the exact results.
"""
