"""The command line: ``python -m hearthcast.llm <query> --data <folder> [--output <folder>]``."""

import argparse
import inspect
from collections.abc import Sequence

from hearthcast.llm import queries
from hearthcast.sessions import command_session
from hearthcast.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query. With ``--output`` its result is stored there as ``result``; otherwise it is previewed."""
    parser = argparse.ArgumentParser(
        prog="hearthcast.llm", description="Prepare a text corpus for training."
    )
    choices = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        if function.__module__ == queries.__name__:
            purpose = inspect.getdoc(function)
            command = choices.add_parser(
                name, help=purpose.splitlines()[0], description=purpose
            )
            command.add_argument(
                "--data", required=True, help="folder of Parquet tables"
            )
            command.add_argument("--output", help="folder for the result")
    options = parser.parse_args(argv)

    result = getattr(queries, options.query)(
        command_session(options.query), options.data
    )
    if options.output:
        write_table(result, options.output, "result")
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
