"""End-to-end jobs and the named queries built from the operators.

Every query function takes ``(spark, tables_dir)``: it reads the input tables
from ``tables_dir`` and returns a DataFrame; jobs that store or export data
write below the session's shared folder (see :mod:`panelcast.session`).
"""
