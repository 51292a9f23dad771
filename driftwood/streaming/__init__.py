"""Structured Streaming jobs: incremental, restartable versions of the loads.

Each stream keeps its progress in a checkpoint folder and writes through
either the exactly-once file sink or ``foreachBatch`` with an idempotent,
order-independent merge, so a restart neither loses nor reapplies input.
"""
