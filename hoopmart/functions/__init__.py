"""Column expressions shared by the models and analyses, using only built-in Spark functions.

Arguments are column names or Spark SQL expressions, such as "points" or "fga - three_pa".
Helpers used in staging return SQL strings, so the same expression can also define a catalog view.
"""
