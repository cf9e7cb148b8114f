"""Models trained on event data.

Training uses Spark aggregations or MLlib. Per-video and per-user parameters stay in
DataFrames; only a few global coefficients are collected to the driver.
"""
