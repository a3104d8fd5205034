"""Structured Streaming jobs: landed pages and batch status snapshots as they arrive.

Every job keeps its progress in a checkpoint folder and writes its output so that a
replayed micro-batch overwrites what it wrote before: a restart neither loses nor repeats
rows. ``availableNow`` runs process everything landed so far and stop.
"""
