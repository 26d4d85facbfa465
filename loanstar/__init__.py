"""Mortgage credit-risk analytics on Spark.

Lands delivered loan files, types them leniently, builds a star schema with
delinquency, loss and default flags, checks its quality and answers portfolio
and loan-level questions, all as DataFrame jobs.
"""
