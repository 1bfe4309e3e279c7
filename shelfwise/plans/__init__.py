"""Runnable reports and jobs: each takes a session and the folder of input tables."""
