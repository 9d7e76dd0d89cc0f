"""Structured Streaming jobs: incremental bronze loads, the silver merge and live monthly sales.

Progress lives in each query's checkpoint folder, and every micro-batch writes its own epoch
folder in overwrite mode, so a batch replayed after a restart replaces its own output: no
input is lost or counted twice.
"""
