"""Analytical views, reports and the jobs that run them over a data set."""
