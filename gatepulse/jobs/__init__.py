"""Job entry points that read sources and write outputs.

Functions named ``start_...`` start a streaming job and return a ``StreamJob``. The others are batch
jobs that return the data they wrote. ``python -m gatepulse`` exposes each job as a subcommand.
"""
