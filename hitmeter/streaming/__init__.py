"""Structured Streaming jobs and utilities to run, restart and replay them."""
