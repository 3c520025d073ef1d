"""Spark jobs that turn elevation rasters into map tiles, serve them and analyse their usage."""

__version__ = "0.1.0"
