"""detectframe: Spark DataFrame jobs for object-detection datasets.

The package prepares annotated photo datasets (annotation lists, photo scans,
pixels), builds grid training targets, decodes detector outputs, scores them
with a three-part detection loss, fits anchor boxes and tracks training runs.

Layout:

* ``functions``  - column expressions (keys, box geometry, activations).
* ``sources``    - table loading, text/CSV/anchor/image/feature readers and sinks.
* ``operators``  - DataFrame -> DataFrame operators.
* ``plans``      - whole jobs over a folder of tables, ``job(spark, data_dir)``.
* ``streaming``  - Structured Streaming forms of the ingestion and monitoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
