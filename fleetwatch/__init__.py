"""fleetwatch: health checks for large sensor fleets on Apache Spark.

Readings are ``(sensor_id, ts_ms, value)`` rows.  The library profiles how
regularly each sensor transmits, flags unusual readings (Tukey fences, Local
Outlier Factor, forecast residuals) and reports outlier, inlier and missing
counts per time window and per sensor.  Every operator is a DataFrame ->
DataFrame function that handles all sensors in one Spark job.
"""

__version__ = "0.1.0"
