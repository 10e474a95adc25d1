"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Date-dependent jobs also take `run_date`, and jobs that write output take `out_dir`.
"""
