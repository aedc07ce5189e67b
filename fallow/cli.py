"""Command-line interface: `fallow list` lists the available jobs and `fallow run JOB` runs one."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from fallow.config import Site, load_site_config, get_input_paths
from fallow.plans import JOBS, Settings
from fallow.policy import Gates
from fallow.session import build_session
from fallow.storage.warehouse import Warehouse

_COMMON_PARAMETERS = {"spark", "source", "settings", "gates"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Arguments and configuration are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return

    job = JOBS[args.job]
    try:
        config = _resolve_site_config(args)
        options = _get_job_options(job, args)
    except (OSError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fallow").setLevel(logging.INFO)
    spark = build_session(args.local)
    warehouse = (
        Warehouse(spark, **config.output) if config.output else Warehouse.trial(spark)
    )
    result_df = job(
        spark,
        config.inputs,
        Settings(config.policy, warehouse, args.every, config.directory),
        **options,
    )
    if args.export:
        result_df.write.parquet(args.export)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fallow", description="Find, check and deactivate dormant accounts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")

    # Disallow abbreviations so that a partial flag can never disable a safety gate.
    run_parser = subparsers.add_parser("run", help="run one job", allow_abbrev=False)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `fallow list`"
    )
    run_parser.add_argument("--config", metavar="FILE", help="the site's TOML file")
    run_parser.add_argument(
        "--tables",
        metavar="FOLDER",
        help="read all inputs from NAME.parquet in this folder",
    )
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DAY",
        help="the UTC day of the review",
    )
    run_parser.add_argument("--live", action="store_true", help="open the dry-run gate")
    run_parser.add_argument(
        "--all-users", action="store_true", help="open the single-user gate"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's own option, in TOML",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as '10 minutes'",
    )
    run_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    run_parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    return parser


def _list_jobs() -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _resolve_site_config(args: argparse.Namespace) -> Site:
    config = load_site_config(args.config) if args.config else Site()
    if args.tables:
        config = replace(config, inputs=get_input_paths(args.tables))
    if args.as_of:
        config = replace(config, policy=config.policy.on(args.as_of))
    if not config.inputs and not config.directory:
        raise ValueError(
            "name the inputs with --tables or in the file given to --config"
        )
    return config


def _get_job_options(job: Callable, args: argparse.Namespace) -> dict:
    param_names = inspect.signature(job).parameters.keys()
    options = tomllib.loads("\n".join(args.set))
    if unknown_options := options.keys() - (param_names - _COMMON_PARAMETERS):
        raise ValueError(
            f"{job.__name__} has no option {', '.join(sorted(unknown_options))}"
        )
    if "gates" in param_names:
        return options | {
            "gates": Gates(dry_run=not args.live, single_user=not args.all_users)
        }
    if args.live or args.all_users:
        raise ValueError(f"{job.__name__} has no gates to open")
    return options
