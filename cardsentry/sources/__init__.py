"""Sources and sinks: the raw record log, landed tables, decoding and
quarantine of payloads, wire encoding and the flagged/processed sinks."""
