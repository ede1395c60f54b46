"""SQL builders for labels and flags, so that ordered rules can be defined as data."""

from collections.abc import Iterable, Mapping


def case_when(rules: Mapping[str, str], default: str | None = None) -> str:
    """Build a CASE expression returning the first matching rule's label. Null conditions don't match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {label!r}" for label, condition in rules.items()
    )
    else_clause = "" if default is None else f"ELSE {default!r}"
    return f"CASE {when_clauses} {else_clause} END"


def at_least_n_reach(min_count: int, columns: Iterable[str], reach: int) -> str:
    """Build a SQL predicate that is true when at least `min_count` columns are >= `reach`."""
    count_expr = " + ".join(f"IF({column} >= {reach}, 1, 0)" for column in columns)
    return f"{count_expr} >= {min_count}"
