"""Runnable jobs: each function takes a session and the folder holding the input
tables (plus its own parameters) and returns a DataFrame. Jobs that write
tables take a ``warehouse`` folder, defaulting to a fresh folder under the
session's shared work folder."""
