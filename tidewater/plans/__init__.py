"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the landed tables it
needs from ``tables_dir`` and returns a DataFrame; jobs that must write also
take output locations (defaulting to a fresh folder under the session's
``spark.checkpoint.dir``)."""
