"""General-purpose DataFrame operators that Spark lacks, designed to spread heavily skewed keys across tasks.

Temporary columns are prefixed with an underscore and dropped before an operator returns.
"""
