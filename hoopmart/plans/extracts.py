"""Storing the standing reports as small Parquet extracts for reporting tools."""

from collections.abc import Callable
from functools import partial

from hoopmart.analytics.reports import REPORTS, run_report
from hoopmart.functions.expressions import quoted
from hoopmart.models.tables import Tables
from hoopmart.plans.concurrency import run_concurrently
from hoopmart.plans.sql_catalog import create_schema, replace_view
from hoopmart.sources.store import Store


def publish_reports(tables: Tables, extracts: Store) -> None:
    """Replace all extracts at once, from one state of the warehouse, which is only read."""

    def store_report(report: Callable) -> None:
        extracts.overwrite(report.__name__, run_report(report, tables))

    steps = {report.__name__: partial(store_report, report) for report in REPORTS}
    run_concurrently(extracts.spark, steps)
    extracts.publish()


def register_extracts(extracts: Store, database: str) -> None:
    """Point one catalog view per report at its newest extract.

    An extract's folder changes with every publication. With a shared metastore, these views give
    reporting tools names that stay the same.
    """
    create_schema(extracts, database)
    for report in REPORTS:
        name = report.__name__
        description = report.__doc__.partition("\n")[0]
        view = f"{quoted(database)}.{name}"
        replace_view(extracts.spark, view, description, extracts.statement(name))
