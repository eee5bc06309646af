"""Pipeline jobs. Each reads its inputs, applies operators and writes its outputs, and is safe to rerun."""
