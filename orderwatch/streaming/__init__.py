"""Structured Streaming jobs over order lines as export files land.

Every job reads a folder that receives order-line files, keeps its progress
in a checkpoint folder and can be stopped and started again: the file source
and the checkpoint make each file count exactly once.
"""
