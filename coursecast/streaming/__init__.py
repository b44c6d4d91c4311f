"""Structured Streaming jobs over the activity log.

Collectors drop activity files into a landing folder; these jobs read it with
``readStream`` in arrival order, keep their progress in a checkpoint folder and
write results that are exactly-once across restarts.
"""
