"""End-to-end jobs. Each public job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame; jobs with side outputs write them under the session's
shared work folder."""
