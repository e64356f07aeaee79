"""Structured Streaming forms of the warehouse jobs.

Jobs are layered the way the warehouse's topics are: the log split writes
a page topic, visits and bounces read it, the visitor summary reads all
three.  Each job writes every micro-batch into its own ``batch=<id>``
folder, so a restart that replays a batch overwrites it instead of adding
rows twice, and the checkpoint folder records what was done.
"""
