"""End-to-end jobs: each composes sources and operators into one table.

Every job has a DataFrame-level builder (``build_*`` or a plain noun) and a
``(spark, root)`` entry point that reads the landed tables under ``root``.
"""
