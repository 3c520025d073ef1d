"""Byte formats that tasks read and write one value at a time."""
