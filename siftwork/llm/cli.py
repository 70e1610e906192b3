"""CLI for the corpus jobs. Each job parameter becomes an option, which is required unless it has a default."""

import argparse
import inspect
from collections.abc import Sequence

from siftwork.cli import add_session_options, run_job
from siftwork.llm import jobs

JOBS = {
    "extract-text": jobs.extract_text,
    "filter-urls": jobs.filter_urls,
    "identify-languages": jobs.identify_languages,
    "judge-quality": jobs.judge_quality,
    "deduplicate": jobs.deduplicate,
    "link-similar": jobs.link_similar,
    "redact": jobs.redact,
    "mix": jobs.mix,
    "find-neighbours": jobs.find_neighbours,
    "pack": jobs.pack,
    "shard": jobs.shard,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m siftwork.llm", description="Prepare training data on Spark."
    )
    subcommands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    parameters = {
        name: list(inspect.signature(job).parameters.values())[1:]
        for name, job in JOBS.items()
    }
    for name, job in JOBS.items():
        summary = job.__doc__.replace("``", "")
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        for param in parameters[name]:
            type_kwargs = (
                {"nargs": "+"}
                if param.annotation == Sequence[str]
                else {"type": param.annotation}
            )
            default_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subcommand.add_argument(
                f"--{param.name.replace('_', '-')}", **type_kwargs, **default_kwargs
            )
        add_session_options(subcommand)
    options = parser.parse_args(argv)
    job_args = [getattr(options, param.name) for param in parameters[options.command]]
    return run_job(lambda spark: JOBS[options.command](spark, *job_args), options)
