"""Batch jobs and reports, grouped by domain.

Each is a function of `(spark, source)`, where `source` is a directory of extracts or a `Sources` instance.
Jobs that write tables also take `output`. A `.sql` file of the same name defines the expected result in plain
SQL; the tests compare the two.
"""
