"""Structured Streaming versions of the landing and aggregation jobs.

Streams read files as they arrive in a landing folder and commit progress
to a checkpoint, so a stopped query restarts where it left off.  Results
that late data must update are written as per-batch partial aggregates:
each micro-batch overwrites only its own ``batch=<id>`` folder, so a
replayed batch replaces its earlier attempt, and readers merge the
partials with an ordinary aggregate.  This keeps no unbounded state in the
stream and counts every row however late it arrives.
"""
