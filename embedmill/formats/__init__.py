"""TFRecord binary format: Example payloads, record framing and checksums."""
