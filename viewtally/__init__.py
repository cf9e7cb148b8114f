"""Video engagement analytics on Apache Spark.

The package processes raw view, like, comment and share messages into stored events, hourly
history, a store of current metrics and reports. See the README for an overview of the subpackages.
"""

__version__ = "0.1.0"
