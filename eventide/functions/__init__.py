"""Column expressions: JSON decoding and encoding, text helpers and snapshot documents."""
