"""Column expressions for arithmetic, wall-clock time, JSON payloads and business rules."""
