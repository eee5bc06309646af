"""I/O for folders, tables, CSV exports, the prediction log, tracking runs and the model registry."""
