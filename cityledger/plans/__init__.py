"""Domain analyses, each a lazy DataFrame function plus a runner over a folder of tables.

Runners named ``run_<analysis>(spark, tables_dir)`` read the Parquet tables they
need from ``tables_dir`` and return the analysis result; ``*_SQL`` constants
state the same result in plain SQL over views named like the tables, and the
tests hold the two to each other.
"""
