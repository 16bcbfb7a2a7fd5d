"""Election jobs: each public job takes ``(spark, root)``, reads the tables under
``root`` and returns a DataFrame; jobs that store tables also take an output path."""
