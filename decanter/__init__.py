"""decanter: incremental ELT and sales analytics for liquor-sales invoice lines on Spark.

Subpackages:

* ``sources``   reading the tables, landing files and raw CSV lines;
* ``functions`` column expressions (calendar, clock, text, type conversion);
* ``operators`` DataFrame-to-DataFrame building blocks (summaries, merge, changes, ingest);
* ``plans``     jobs over a tables folder, composed from the operators, and table writes;
* ``streaming`` Structured Streaming jobs: file ingest, change consumption, gated refresh.
"""

__version__ = "0.1.0"
