"""Runnable jobs: each function takes a session and a data folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they read the tables
they need and compose the operators.
"""
