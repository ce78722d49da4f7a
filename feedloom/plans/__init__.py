"""End-to-end batch jobs. Each reads its inputs, applies operators and writes output tables by date."""
