"""Lodging back-office analytics on Spark.

Whole-table versions of what a hotel back office computes one request at a
time: availability and prices, booking intake, billing, status workflows,
work queues, searches and management reports, plus streaming twins of the
live views.  See ``hostelry.jobs`` for the runnable jobs.
"""
