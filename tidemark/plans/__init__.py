"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` that reads the raw
tables in ``data_dir`` and returns a DataFrame; jobs that store results write them under
a fresh folder of the session's shared output root (see ``tidemark.session``)."""
