"""Distributed trainers.

Training rows stay on the executors. Each training step is one pass over the
cached rows (``engine.partition_sums``): parameters are broadcast, every
partition computes its loss and gradient (or locally updated weights) with
NumPy on Arrow batches, and only per-partition sums come back to be added on
the driver, which holds parameters and never a table.
"""
