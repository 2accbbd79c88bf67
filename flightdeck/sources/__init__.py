"""Readers of the input tables, the raw zone, detail documents and directories, and the sinks."""
