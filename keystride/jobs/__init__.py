"""Ready-made jobs over the workset and control tables.

Each function takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that write (sinks,
logs, quarantine) do so below a fresh run folder of the shared work folder (see
:mod:`keystride.session`) and return what they wrote.
"""
