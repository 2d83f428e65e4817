"""Runnable jobs: each takes a Spark session and the folder holding the extracts.

Every job returns a DataFrame; jobs that publish tables return the rows read
back from the table they wrote.
"""
