"""Exchange-rate and macroeconomic analytics on Spark.

The package is organised by role:

* ``functions`` - column expressions (date and number parsing, ticker normalisation, formatting);
* ``operators`` - ``DataFrame -> DataFrame`` building blocks keyed by series columns;
* ``sources`` - readers and writers for landed files, bar loading and catalog tables;
* ``plans`` - the end-to-end jobs, each a function of ``(spark, data_dir)`` over the raw tables;
* ``streaming`` - incremental versions of the bar jobs on Structured Streaming.
"""

__version__ = "0.1.0"
