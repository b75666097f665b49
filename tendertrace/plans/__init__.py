"""Runnable jobs: each reads a data folder, chains operators and returns a DataFrame."""
