"""Command-line interface with one subcommand per job, each taking input paths and an output directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from siftwork.operators.hits import SOURCE_TERMS
from siftwork.operators.profiling import CORPORA
from siftwork.plans import (
    directory,
    features,
    loans,
    models,
    networks,
    people,
    reconcile,
    results_store,
    review,
)
from siftwork.plans.preview import load_csv
from siftwork.runtime import build_session
from siftwork.sources.search_results import KINDS, Snapshots
from siftwork.streaming import decisions, deliveries
from siftwork.streaming.runner import TriggerConfig

# Help text for path options, keyed by job parameter name.
PATH_OPTION_HELP = {
    "pages": "table of fetched pages",
    "people": "linked people table",
    "events": "table of loan events",
    "results": "table of search results",
    "repos": "table of repository search results",
    "users": "table of account search results",
    "records": "table of catalogue records",
    "cleaned": "output folder of clean-results",
    "mapping": "table from cleaned names to catalogue columns",
    "decisions": "log of the curators' answers",
    "output": "folder for the results",
}

# Help text for numeric options. Omitted options fall back to the job's default.
NUMERIC_OPTION_HELP = {
    "threshold": "link names whose similarity, from 0 to 100, is above this",
    "max_size": "most members in one community",
}


@dataclass(frozen=True)
class Command:
    """A subcommand's job and fixed arguments. The remaining job parameters are exposed as CLI options."""

    job: Callable
    summary: str
    fixed: dict[str, object] = field(default_factory=dict)

    @property
    def parameters(self) -> dict[str, object]:
        """Type annotations of the job parameters not in ``fixed``, keyed by name."""
        job_params = inspect.signature(self.job).parameters
        return {
            name: parameter.annotation
            for name, parameter in job_params.items()
            if name not in self.fixed
        }


COMMANDS = {
    "load-csv": Command(
        load_csv, "load any CSV files into a table with inferred types"
    ),
    "export-people": Command(
        directory.export_people,
        "link the people on crawled pages to their committee seats",
    ),
    "directory-network": Command(
        directory.build_network, "turn crawled pages into a people table and two graphs"
    ),
    "clean-people": Command(
        people.clean_people, "apply corrected names and added areas to the people table"
    ),
    "export-graph": Command(
        networks.export_affiliation_graph, "save the people table's graph as GEXF"
    ),
    "export-network": Command(
        networks.export_person_network, "save the people table's person network as GEXF"
    ),
    "ingest-results": Command(
        results_store.ingest_csv, "load raw search-result CSV files into a typed table"
    ),
    "export-results": Command(results_store.export_csv, "save search results as CSV"),
    "upsert-results": Command(
        results_store.upsert_results, "merge a fresh crawl into the stored results"
    ),
    "sort-results": Command(
        results_store.write_newest_first, "save search results newest first"
    ),
    "reconcile": Command(
        reconcile.reconcile_results,
        "reduce all snapshots to one labelled row per search",
    ),
    "resume": Command(
        review.resume_state, "add a crawl's new entities to the review's state"
    ),
    "review": Command(
        review.review_results,
        "apply answers, double-check, and list what is still open",
    ),
    "clean-results": Command(
        review.clean_search_results, "reconcile and review in one restartable job"
    ),
    "publish-entities": Command(
        review.publish_kept_entities, "save the repositories and accounts that stay in"
    ),
    "profile-corpora": Command(
        features.profile_corpora, "profile every catalogue feature per corpus"
    ),
    "triage-features": Command(
        features.triage_features,
        "gather evidence on disputed columns and apply answers",
    ),
    "feature-sheets": Command(
        features.lay_out_disputes, "lay out each disputed column for its curator"
    ),
    "type-records": Command(
        features.type_records, "turn list, dict and tuple cells into typed columns"
    ),
    "keep-features": Command(
        features.keep_features, "reduce the catalogue to the kept features"
    ),
    "loan-graph": Command(loans.build_loan_graph, "build the member-book graph"),
    "member-network": Command(
        loans.build_side_network,
        "link members through books",
        {"nodes": loans.MEMBERS, "through": loans.BOOKS},
    ),
    "book-network": Command(
        loans.build_side_network,
        "link books through members",
        {"nodes": loans.BOOKS, "through": loans.MEMBERS},
    ),
    "communities": Command(
        loans.find_reading_communities, "divide the members into reading communities"
    ),
    "learn-languages": Command(
        models.learn_languages, "learn a language detector from reviewed texts"
    ),
    "validate-detector": Command(
        models.validate_detector, "measure the detector on texts it has not seen"
    ),
    "learn-rejections": Command(
        models.learn_rejections, "learn which repositories get rejected"
    ),
    "score-repositories": Command(
        models.score_repositories, "score a later crawl with a saved rejection model"
    ),
    "learn-corpora": Command(
        models.learn_corpora, "learn to tell the two corpora apart"
    ),
    "score-records": Command(
        models.score_records, "score new records with a saved corpus model"
    ),
    "follow-entity-decisions": Command(
        decisions.follow_entity_decisions, "stream answers onto the search results"
    ),
    "follow-row-decisions": Command(
        decisions.follow_row_decisions, "stream answers onto the people table"
    ),
    "follow-feature-decisions": Command(
        decisions.follow_feature_decisions, "stream answers onto the column profile"
    ),
    "follow-pace": Command(
        decisions.follow_review_pace, "count answers per day as they arrive"
    ),
    "follow-results": Command(
        deliveries.follow_results, "keep the newest hit per search as results arrive"
    ),
    "follow-directory": Command(
        deliveries.follow_directory, "keep the directory current as pages arrive"
    ),
    "follow-loans": Command(
        deliveries.follow_co_borrowing,
        "keep the member network current as loans arrive",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using the job's docstring as its description."""
    parser = argparse.ArgumentParser(
        prog="siftwork", description="Clean, reconcile and link messy tables on Spark."
    )
    subcommands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        _add_options(
            subcommands.add_parser(name, help=command.summary, description=description),
            command.parameters,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = build_parser().parse_args(argv)
    command = COMMANDS[options.command]
    job = partial(command.job, **command.fixed)
    return run_job(
        lambda spark: job(spark, **_build_job_arguments(options, command.parameters)),
        options,
    )


def add_session_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by ``run_job``."""
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N rows of the result"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")


def run_job(job: Callable[[SparkSession], object], options: argparse.Namespace) -> int:
    """Run a job with a SparkSession and return the exit status. Bad input prints a one-line error, not a traceback."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siftwork").setLevel(logging.INFO)
    try:
        result = job(build_session(options.master))
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"siftwork {options.command}: {error}", file=sys.stderr)
        return 1
    if options.show:
        for df in [result] if isinstance(result, DataFrame) else result:
            df.show(options.show)
    return 0


def _add_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, object]
) -> None:
    for name in filter(PATH_OPTION_HELP.get, parameters):
        parser.add_argument(
            f"--{name}",
            required=parameters[name] is str,
            metavar="PATH",
            help=PATH_OPTION_HELP[name],
        )
    for name in filter(NUMERIC_OPTION_HELP.get, parameters):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=argparse.SUPPRESS,
            help=NUMERIC_OPTION_HELP[name],
        )
    if "inputs" in parameters:
        for kind in KINDS:
            group = parser.add_argument_group(
                f"{kind.name} results, in one table or in one place per snapshot"
            )
            for role in ("table", "fresh", "older", "saved"):
                group.add_argument(f"--{kind.name}-{role}", metavar="PATH")
    if "profiles" in parameters:
        group = parser.add_argument_group(
            "column profiles, in one table or in one place per corpus"
        )
        for name in ("profiles", *(f"{corpus}-profile" for corpus in CORPORA)):
            group.add_argument(f"--{name}", metavar="PATH")
    if "multiline" in parameters:
        parser.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            help="no field spans lines, so split large files",
        )
    if "kind" in parameters:
        parser.add_argument(
            "--kind", required=True, choices=[kind.name for kind in KINDS]
        )
    if "files" in parameters:
        parser.add_argument(
            "--files",
            required=True,
            nargs="+",
            metavar="PATH",
            help="CSV files or folders",
        )
    if "model" in parameters:
        parser.add_argument(
            "--model",
            required=True,
            metavar="PATH",
            help="model saved by an earlier run",
        )
    if "detector" in parameters:
        parser.add_argument(
            "--detector",
            metavar="PATH",
            help="use this saved detector instead of learning one",
        )
    if "terms" in parameters:
        parser.add_argument(
            "--terms", nargs="+", default=SOURCE_TERMS, help="source terms under study"
        )
    if "trigger" in parameters:
        parser.add_argument(
            "--trigger",
            help="repair the entities that have a query containing this text",
        )
    if "pace" in parameters:
        parser.add_argument("--files-per-batch", type=int, metavar="N")
        parser.add_argument(
            "--interval",
            help="keep running and look for new files this often, such as '1 minute'",
        )
    add_session_options(parser)


def _build_job_arguments(
    options: argparse.Namespace, parameters: Mapping[str, object]
) -> dict[str, object]:
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "inputs" in parameters:
        job_kwargs["inputs"] = _resolve_snapshots(vars(options))
    if "profiles" in parameters:
        job_kwargs["profiles"] = _resolve_profiles(vars(options))
    if "kind" in parameters:
        job_kwargs["kind"] = next(kind for kind in KINDS if kind.name == options.kind)
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(options.files_per_batch, options.interval)
    return job_kwargs


def _resolve_profiles(options: dict[str, str | None]) -> features.Profiles:
    paths = {corpus: options[f"{corpus}_profile"] for corpus in CORPORA}
    if any(paths.values()) if options["profiles"] else not all(paths.values()):
        raise ValueError(
            f"Give either --profiles alone, or {' and '.join(f'--{name}-profile' for name in CORPORA)}."
        )
    return options["profiles"] or paths


def _resolve_snapshots(options: dict[str, str | None]) -> list[Snapshots]:
    inputs = []
    for kind in KINDS:
        table, fresh, older, saved = (
            options[f"{kind.name}_{role}"]
            for role in ("table", "fresh", "older", "saved")
        )
        if table and not (fresh or older or saved):
            inputs.append(Snapshots.in_one_table(kind, table))
        elif fresh and not table:
            inputs.append(Snapshots(kind, fresh, older, saved))
        elif table or older or saved:
            raise ValueError(
                f"Give either --{kind.name}-table alone, or --{kind.name}-fresh and any other snapshots."
            )
    if not inputs:
        raise ValueError(
            "Give the results of at least one kind, such as --repo-table or --repo-fresh."
        )
    return inputs
