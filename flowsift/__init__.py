"""Network-flow intrusion analytics on Spark: ingest, features, detectors, evaluation and drift."""
