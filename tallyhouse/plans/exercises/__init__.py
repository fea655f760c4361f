"""Fifteen classic exercises on averages, top-k and anti joins: five each for a shop, a video service and a clinic.

Each query can run against either the feed or the relational dataset it was originally written for. Results
are grouped by id because names are not unique, and "highest" and "most" queries keep ties.
"""
