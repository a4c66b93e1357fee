"""The jobs, one module per domain. Functions named ``q_*`` take
``(spark, tables_dir)``, read the tables they need from that folder and return
the job's result as a DataFrame."""
