"""Run any job or report from the command line: ``python -m creditweir --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from creditweir import operations
from creditweir.analytics import queries as analytics
from creditweir.models import queries as models
from creditweir.monitoring import queries as monitoring
from creditweir.plans import queries as batch
from creditweir.session import build_session
from creditweir.sources.scratch import release_intermediates
from creditweir.streaming import queries as streaming

Commands = dict[str, Callable[..., DataFrame]]

_MODULES = (batch, streaming, analytics, monitoring, models)
_PARAMETERS = {
    "data_dir": {"help": "folder that holds the input tables"},
    "warehouse_dir": {"help": "folder that holds the ten tables"},
    "output_dir": {
        "help": "folder for the job's tables and progress; reuse it to continue"
    },
    "poll_seconds": {
        "help": "keep running, and look for new input this often",
        "type": float,
    },
    "cutoff": {
        "help": "first UTC date that the model must not see",
        "type": date.fromisoformat,
    },
    "first_date": {"help": "first UTC date to read", "type": date.fromisoformat},
    "last_date": {"help": "last UTC date to read", "type": date.fromisoformat},
    "query": {"help": "a SQL query"},
    "table": {"help": "name of a table that is partitioned by day"},
}


def discover_commands(modules: Sequence[ModuleType] = _MODULES) -> Commands:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, commands: Commands | None = None) -> None:
    """Run the selected command, then save its result or show the first rows."""
    commands = commands or discover_commands([operations, *_MODULES])
    options = vars(_build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditweir").setLevel(logging.INFO)
    run_command = commands[options.pop("command")]
    save_path = options.pop("save")
    spark = build_session(options.pop("master"))
    result = run_command(spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
    release_intermediates(spark)


def _build_parser(functions: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditweir")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in functions.items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
        _spark, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            settings = _PARAMETERS[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **settings)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=argparse.SUPPRESS, **settings)
    return parser
