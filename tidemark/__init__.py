"""tidemark: restart-safe analytics over partitioned message logs, on Spark.

The library reads Kafka-style message logs (topic, partition, offset, key,
value, arrival time), parses their JSON payloads, counts messages in sliding
and per-minute windows, keeps a queryable ledger of committed offset ranges
to resume from, and audits delivery for lost or duplicated messages.

Layout:

* ``functions`` - column expressions: UTF-8 decoding, payload parsing,
  message-time parsing, UTC time formatting, offset-store JSON records.
* ``sources``   - table readers, topic scans and resumed scans, sinks.
* ``operators`` - DataFrame -> DataFrame operators (counts, windows, ledger,
  audits, profiles, ordered sequence operators).
* ``plans``     - runnable reports and jobs over a folder of tables,
  each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming forms: the resumable micro-batch
  pipeline with its offset ledger, and watermarked counts and dedupe.
"""

__version__ = "0.1.0"
