"""Restartable batch jobs that chain operators and commit the results."""
