"""End-to-end jobs: each reads the input tables from a folder and returns (and where
its job is to publish, writes) a DataFrame.  Every function here takes
``(spark, tables_dir)`` plus optional output locations."""
