"""Listing and converting the loose CSV and JSON files of a landing folder.

Every file gets its own output, but never its own job. A folder is taken a page of its listing at a
time. The files of a page are read together, written into one folder each, and renamed into place.
"""
