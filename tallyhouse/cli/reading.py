"""CLI commands for running named queries and inspecting job output tables."""

import inspect
from collections.abc import Callable, Iterable

from tallyhouse.cli.options import Invocation
from tallyhouse.plans.board.standings import (
    build_constituency_menu,
    rank_results,
    standings_table,
)
from tallyhouse.queries import QUERIES
from tallyhouse.sources.stored_table import load_table, save_table


def list_queries(job: Invocation) -> None:
    """Print the named queries with their parameters and descriptions."""
    for name, query_fn in QUERIES.items():
        print(
            name,
            *(
                f"[{parameter}={default}]"
                for parameter, default in _get_parameter_defaults(query_fn).items()
            ),
        )
        print("   ", inspect.getdoc(query_fn).splitlines()[0])


def query(job: Invocation) -> None:
    """Run a named query on a data folder or on catalog:NAMESPACE, and print or save its result."""
    query_fn = QUERIES[job.arguments.query]
    parameters = _parse_parameter_overrides(
        job.arguments.set, _get_parameter_defaults(query_fn)
    )
    result_df = query_fn(job.spark, job.arguments.data, **parameters)
    if job.arguments.save:
        save_table(result_df, job.arguments.save)
    else:
        result_df.show(job.arguments.rows, truncate=False)


def show(job: Invocation) -> None:
    """Print the first rows of a job's output table."""
    load_table(job.spark, job.arguments.table).show(job.arguments.rows, truncate=False)


def results(job: Invocation) -> None:
    """Print a board's ranked results for a state or constituency, or list the available ones if neither is given."""
    state = job.arguments.state
    constituency = job.arguments.constituency
    standings_df = load_table(
        job.spark, standings_table(job.spark, job.arguments.board).path
    )
    if state is None and constituency is None:
        result_df = build_constituency_menu(standings_df).orderBy("state")
    else:
        result_df = rank_results(standings_df, state, constituency).orderBy("place")
    result_df.show(job.arguments.rows, truncate=False)


def _get_parameter_defaults(query_fn: Callable) -> dict[str, object]:
    parameters = inspect.signature(query_fn).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_parameter_overrides(
    assignments: Iterable[tuple[str, str]], defaults: dict[str, object]
) -> dict[str, object]:
    """Cast each override to the type of its parameter's default, leaving it a string if the default is None."""
    overrides = {}
    for name, raw_value in assignments:
        if name not in defaults:
            raise SystemExit(
                f"the query has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            overrides[name] = (
                raw_value if defaults[name] is None else type(defaults[name])(raw_value)
            )
        except ValueError:
            raise SystemExit(
                f"{name} takes a value like {defaults[name]}, not {raw_value!r}"
            ) from None
    return overrides


# (command, option names) pairs.
COMMANDS = (
    (list_queries, ()),
    (query, ("query", "--data", "--set", "--save", "--rows")),
    (show, ("table", "--rows")),
    (results, ("--board", "--state", "--constituency", "--rows")),
)
