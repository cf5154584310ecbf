"""Run a predefined query from the command line: `python -m tickloom market_breadth DATA_DIR`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tickloom import plans
from tickloom.session import build_session
from tickloom.sources.files import write_files

Queries = dict[str, Callable[..., DataFrame]]


def get_module_queries(module: ModuleType) -> Queries:
    """Return the public functions defined in `module` that take `data_dir`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def find_queries() -> Queries:
    """The queries of `tickloom.plans`, by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def find_table_queries() -> Queries:
    """Return the queries that read only the landed tables and take no `source` argument."""
    all_queries = find_queries().items()
    return {
        name: q
        for name, q in all_queries
        if "source" not in inspect.signature(q).parameters
    }


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Parse the arguments, run the selected query, and show or write its result."""
    queries = queries or find_queries()
    summaries = (
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="tickloom",
        epilog="\n".join(["queries:", *summaries]).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="query")
    parser.add_argument("data_dir", help="the folder of the landed tables")
    parser.add_argument(
        "--folder", help="where a loading job or live table keeps its datasets"
    )
    parser.add_argument(
        "--source", help="the files that a migration, reload or import reads"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without one it is shown"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", help="a Spark master such as local[8]")
    args = parser.parse_args(argv)

    query = queries[args.query]
    paths = {
        name: path for name in ("source", "folder") if (path := getattr(args, name))
    }
    try:
        inspect.signature(query).bind(None, args.data_dir, **paths)
    except TypeError as error:
        parser.error(f"{args.query}: {error}")
    logging.basicConfig()
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result = query(build_session(args.master), args.data_dir, **paths)
    if args.output:
        write_files(result, args.output, args.format)
    else:
        result.show()


if __name__ == "__main__":
    main()
