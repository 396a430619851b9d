"""meterline: trip-demand analytics on Spark.

The package turns raw taxi trip records, hourly weather fetches and zone
polygons into cleaned silver tables, demand marts, zone segments and the
report tables built from them. Every operator is a function from DataFrame
to DataFrame (thresholds are keyword arguments), so jobs compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.

Subpackages:

* ``sources``   -- readers and writers (landing, weather flattening, zones, layers)
* ``functions`` -- column expressions (calendar, categories, rounding, projection)
* ``operators`` -- cleaning, marts, demand reports, quality checks, segments, map
* ``plans``     -- end-to-end jobs that read a folder of raw tables
* ``streaming`` -- Structured Streaming versions of cleaning and the marts
"""

__version__ = "0.1.0"
