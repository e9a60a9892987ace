"""The jobs: one module per workload, each query a function of
``(spark, base_dir, ...)`` returning a DataFrame."""
