"""Warehouse models, each defined as a function from input DataFrames to an output DataFrame.

Raw tables are cleaned in `staging`, combined in `intermediate`, and shaped into a star schema by
`dimensions` and `facts`. `catalog` lists the models with their inputs, and `tables` resolves them.
"""
