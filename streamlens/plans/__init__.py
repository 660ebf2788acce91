"""Ready-to-run jobs over the event tables.

Each public function ``name(spark, data_dir)`` reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``) and returns the job's result as a
DataFrame. Running aggregates, window totals and joins are computed in one pass
over the tables; watermark jobs compute the watermark of each batch exactly.
Jobs that deliver to a sink run the streaming job over the replayed input and
return what it wrote, and :mod:`streamlens.plans.live` does so for the others.
The ``start_*`` functions start the streaming form of each job.
"""
