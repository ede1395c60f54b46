"""Reports and analyses: functions that take warehouse tables and parameters and return a DataFrame.

An analysis covers all seasons unless `season` specifies one or more. Means are unweighted, ignore
nulls and are rounded to one decimal place (two for box plus-minus). Players are grouped by name,
so players who share a name are merged. Every ranking has tie-breakers, so results are deterministic.
"""
