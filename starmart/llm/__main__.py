"""Run a corpus query against a data directory and write its result: `python -m starmart.llm QUERY data/ out/`."""

import argparse
import inspect

from starmart.llm import queries
from starmart.runtime.output import write_and_reload
from starmart.runtime.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet to a subdirectory named after it."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    epilog = "\n".join(
        f"{name:25}{query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "starmart.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    write_and_reload(
        queries_by_name[args.query](build_session(), args.data_dir),
        args.output,
        args.query,
    )


if __name__ == "__main__":
    main()
