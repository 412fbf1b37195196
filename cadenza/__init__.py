"""Audio features, track clustering and music recommendation on Spark.

Subpackages:

* ``sources``   -- reading and writing tables, feature documents and audio files
* ``functions`` -- column expressions and the small NumPy helpers used in tasks
* ``operators`` -- DataFrame-in, DataFrame-out operations
* ``plans``     -- end-to-end jobs over a data folder, writing their outputs
* ``streaming`` -- incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
