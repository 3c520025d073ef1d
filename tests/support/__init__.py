"""Test data and simple, unoptimised reference implementations of the jobs."""
