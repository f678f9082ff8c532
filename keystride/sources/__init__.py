"""Readers and writers for the workset, the job registry and the checkpoint log."""
