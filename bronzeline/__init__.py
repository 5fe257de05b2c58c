"""bronzeline: keep lake tables in step with operational databases, on Spark.

The package loads relational snapshots into "bronze" lake tables, decodes
change streams written with evolving Avro or JSON schemas, keeps the latest
change for each key and applies upserts and deletes in batch or with
Structured Streaming.  Around that core it offers Spark jobs for source
catalog analysis, repeatable synthetic data, metric reshaping and search text
preparation.

Layout:

* ``functions``  column expressions (temporal decoders, key hashes, text rules)
* ``sources``    readers: change records, schema registry, Avro decoding, JDBC, files
* ``operators``  DataFrame -> DataFrame building blocks
* ``sinks``      versioned Parquet lake tables and partitioned landings
* ``streaming``  micro-batch apply, mirroring, archiving and progress capture
* ``plans``      end-to-end jobs that read a folder of source tables
"""

__version__ = "0.1.0"
