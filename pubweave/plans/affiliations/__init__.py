"""Dimensions affiliation analysis: author locations, spelling variants and collaborations."""
