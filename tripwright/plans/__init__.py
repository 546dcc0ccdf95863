"""Jobs that chain sources, operators and sinks into ingest, stage and report runs."""
