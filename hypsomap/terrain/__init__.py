"""Terrain analysis on one continuous surface across cell borders.

Local metrics need a single shuffle into windows with a halo. Problems involving paths of arbitrary length are
solved per block, after Spark has resolved the dependencies between blocks along their seams (shared borders).
"""
