"""End-to-end jobs.

Each job is a function of ``(spark, data_dir, ...)``: it reads the tables it
needs from ``data_dir``, writes the outputs its purpose calls for under
``out_dir`` (a fresh folder under ``spark.checkpoint.dir`` by default) and
returns its result as a ``DataFrame``.
"""
