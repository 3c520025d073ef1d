"""Column expressions for cell names, colours, tile keys, map projections and timestamps.

Arguments are column names or SQL expressions. All expressions are evaluated in the JVM.
"""
