"""rivulet: file and stream ingestion, data-quality rules, change data capture
and stream-stream joins, written as composable Spark DataFrame and Structured
Streaming functions.

Every public function takes DataFrames (or paths) and returns DataFrames or
writes tables; nothing collects table rows to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
