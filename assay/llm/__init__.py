"""Preparation of training text: filtering, deduplication, decontamination, packing and formats.

Nothing outside this subpackage imports it.
"""
