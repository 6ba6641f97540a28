"""tidewater: Spark-native analytics jobs for logs, messages, pages, graphs and models.

Every public function takes and returns DataFrames (or writes them), so the
caller owns the SparkSession and Catalyst plans the work.  Sub-packages:

- ``sources``    parse raw line tables, CSV files, message records and file trees
- ``functions``  Column-level building blocks (tokens, numbers, JSON, URLs, hashing)
- ``operators``  relational, text, sampling, graph, link, matrix and model operators
- ``streaming``  Structured Streaming sources, windowed aggregates and sinks
- ``plans``      named end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
