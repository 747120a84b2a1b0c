"""End-to-end jobs: one function of ``(spark, data_dir)`` per query, plus the
``run_*`` entry points that write their outputs (see ``cli``)."""
