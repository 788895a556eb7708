"""tallyloom: word statistics and CDN traffic billing on Spark DataFrames.

Operators are plain functions from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into
the scan and combines aggregates map-side. Modules:

* ``functions`` - column expressions (tokens, log-line fields, number text)
* ``operators`` - word, access-log, billing and approximate operators
* ``sources``   - readers and writers for text files and the raw-line tables
* ``streaming`` - streaming and incremental (upsert) jobs with checkpoints
* ``plans``     - ready-made queries over a data folder
"""

__version__ = "0.1.0"
