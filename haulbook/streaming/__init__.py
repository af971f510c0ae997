"""Structured Streaming jobs that keep warehouse tables up to date.

Messages are delivered at least once, in any order, and sometimes days late, and none may be lost.
An event-time watermark would drop late messages, and a state store without one would grow
unbounded. These jobs therefore keep their state in warehouse tables and commit it atomically with
each micro-batch's results.
"""
