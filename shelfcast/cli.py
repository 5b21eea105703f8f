"""Run any job from the command line: ``python -m shelfcast JOB --input DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import functions as F

from shelfcast.catalog import JOBS
from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators.ml.anomalies import ANOMALY_FEATURES, CONTAMINATION
from shelfcast.operators.ml.demand_models import Boosting, Forest, ModelSettings
from shelfcast.plans.fact_file import fact_file_analysis
from shelfcast.session import create_session
from shelfcast.sources.schemas import INPUT_TABLES
from shelfcast.sources.storage import exists, publish_parquet
from shelfcast.sources.tables import check_tables, table_path


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result to ``<output>/results/<job>`` and show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)

    spark = create_session()
    job, input_path = JOBS[args.job], args.input
    if job is not fact_file_analysis:
        existing_tables = [
            name for name in INPUT_TABLES if exists(spark, table_path(input_path, name))
        ]
        check_tables(spark, input_path, *existing_tables)

    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in _get_job_options(args).items()
        if name in job_params
    }
    result_df = job(spark, input_path, **options)
    published_df = publish_parquet(result_df, f"{args.output}/results/{args.job}")
    published_df.show(truncate=40)

    has_failures = (
        "status" in published_df.columns
        and published_df.filter(F.col("status") != "ok").count()
    )
    return 1 if has_failures else 0


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Map CLI arguments to the keyword arguments that jobs may accept."""
    boosting = Boosting(n_trees=args.boosted_trees) if args.boosted_trees else None
    forest = Forest(n_trees=args.forest_trees)
    return {
        "output_dir": args.output,
        "reuse_facts": args.reuse_facts,
        "management_report": not args.skip_management_report,
        "settings": ModelSettings(forest, boosting, args.target, args.test_share),
        "features": args.anomaly_features,
        "contamination": args.contamination,
        "multi_line": args.multi_line,
        "models_and_studies": args.models_and_studies,
        "policy": InventoryPolicy(
            args.order_cost, args.holding_rate, args.service_factor
        ),
        "product_id": args.product,
    }


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Demand and inventory analytics. A job ignores options that do not concern it.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs listed below")
    add(
        "--input",
        required=True,
        help="folder of the input tables, or the fact CSV to analyse",
    )
    add(
        "--output",
        required=True,
        help="folder to write to; earlier results there are replaced",
    )
    add(
        "--reuse-facts",
        action="store_true",
        help="keep the fact files of an earlier run",
    )
    add(
        "--skip-management-report",
        action="store_true",
        help="no headline or model scorecard",
    )
    add("--product", help="the one product to give monthly demand for")
    add("--forest-trees", type=int, default=Forest.n_trees, help="default %(default)s")
    add(
        "--boosted-trees",
        type=int,
        default=Boosting.n_trees,
        help="default %(default)s; 0 skips",
    )
    add(
        "--target",
        default=ModelSettings.target,
        help="the fact column that the trees predict",
    )
    add(
        "--test-share",
        type=Fraction,
        default=ModelSettings.test_share,
        help="default %(default)s",
    )
    add(
        "--anomaly-features",
        nargs="+",
        default=ANOMALY_FEATURES,
        help="default %(default)s",
    )
    add(
        "--contamination", type=float, default=CONTAMINATION, help="default %(default)s"
    )
    add(
        "--multi-line",
        action="store_true",
        help="imported daily reports may hold line breaks",
    )
    add(
        "--models-and-studies",
        action="store_true",
        help="run these too on the fact CSV",
    )
    for name, default in vars(DEFAULT_POLICY).items():
        add(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help="default %(default)s",
        )
    return parser
