"""Estimates and machine learning models of turnout and party support."""
