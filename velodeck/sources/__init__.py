"""Sources and sinks: strict JSON decoding, landed lines, topic records, poll responses, the lake."""
