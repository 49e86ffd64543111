"""Reusable DataFrame transformations.

Operators take their inputs, dates and business rules as arguments and never read the system clock.
The few that reuse an intermediate result materialize it with :mod:`patronage.sources.scratch`.
"""
