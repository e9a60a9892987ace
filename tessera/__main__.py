"""Run one job from the command line.

    python -m tessera plans.incidents.top_districts /data/tables
    python -m tessera plans.routes.cheapest_fares_from_source /data/tables \\
        --param source=10100 --out /data/out/fares --format parquet

The job is named by its module path under ``tessera`` and function name; it
is called as ``job(spark, tables, **params)``. Without ``--out`` the first
rows are shown; with it the whole result is written by the executors to a new
folder (an existing one is an error).
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect

JOB_PACKAGES = ("plans", "models")


def resolve(name: str):
    """The job function named by a dotted path under ``plans`` or ``models``."""
    module_name, _, function_name = name.rpartition(".")
    if module_name.split(".")[0] not in JOB_PACKAGES:
        raise SystemExit(f"jobs live under {', '.join(JOB_PACKAGES)}: got {name!r}")
    module = importlib.import_module(f"tessera.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or not inspect.isfunction(job):
        raise SystemExit(f"no job named {name!r}")
    return job


def list_jobs() -> list[tuple[str, str]]:
    """(dotted name, first docstring paragraph) of every job: public
    functions of the job modules that take ``spark`` and ``base_dir`` first
    and return a DataFrame."""
    import pkgutil

    jobs = []
    for package in JOB_PACKAGES:
        pkg = importlib.import_module(f"tessera.{package}")
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"tessera.{package}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                returns = str(fn.__annotations__.get("return", ""))
                if (fn.__module__ == module.__name__ and not name.startswith("_")
                        and params[:2] == ["spark", "base_dir"] and returns == "DataFrame"):
                    doc = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
                    jobs.append((f"{package}.{info.name}.{name}", doc))
    return sorted(jobs)


def parse_params(pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs to keyword arguments; Python literals keep their type."""
    params = {}
    for pair in pairs:
        key, _, text = pair.partition("=")
        try:
            params[key] = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            params[key] = text
    return params


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, then show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?",
                        help="module and function, e.g. plans.incidents.top_districts")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master; by default the session's own")
    args = parser.parse_args(argv)
    if args.list:
        for name, doc in list_jobs():
            print(f"{name}\t{doc}")
        return
    if not args.job or not args.tables:
        parser.error("give a job and a tables folder, or --list")

    from tessera.session import build_session
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables, **parse_params(args.param))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
