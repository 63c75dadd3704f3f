"""Column expressions: tick arithmetic, the wire format and counter documents."""
