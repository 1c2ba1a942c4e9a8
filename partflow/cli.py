"""Command-line interface for running a single transfer or a job on a data directory."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from partflow.conventions import DEFAULT_BLOCK_BYTES, DEFAULT_CHUNK_BYTES, MIB
from partflow.jobs import JOBS, JOBS_BY_TOPIC
from partflow.session import create_session_builder
from partflow.transfer.live import transfer
from partflow.workspace import qualify_path


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a transfer did not complete."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    transfer_parser = subparsers.add_parser(
        "transfer", help="download or upload one file or directory"
    )
    transfer_parser.set_defaults(command=_transfer)
    transfer_parser.add_argument(
        "src_url", help="s3://BUCKET/KEY or hdfs://HOST[:PORT]/PATH"
    )
    transfer_parser.add_argument("dst_url", help="a URL of the other kind")
    transfer_parser.add_argument(
        "-C", "--concat", action="store_true", help="join the chunks into one file"
    )
    transfer_parser.add_argument(
        "-p",
        "--chunk-mb",
        "--s3-part-size",
        type=int,
        default=DEFAULT_CHUNK_BYTES // MIB,
        help="MiB in each range of a download (default: %(default)s)",
    )
    transfer_parser.add_argument(
        "-b",
        "--block-mb",
        "--hdfs-block-size",
        type=int,
        default=DEFAULT_BLOCK_BYTES // MIB,
        help="MiB in each block on the cluster; must divide the chunk size (default: %(default)s)",
    )
    transfer_parser.add_argument(
        "--mount",
        nargs=2,
        action="append",
        default=[],
        metavar=("PREFIX", "FOLDER"),
        help="let a folder serve the URLs that start with a prefix",
    )
    transfer_parser.add_argument(
        "--wildcards", action="store_true", help="an upload's source is a pattern"
    )
    transfer_parser.add_argument(
        "--digest", action="store_true", help="read a joined file back for its MD5"
    )
    transfer_parser.add_argument(
        "--dry-run", action="store_true", help="only say what would be moved"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job on the tables of a data folder"
    )
    run_parser.set_defaults(command=_run_job, refuse=run_parser.error)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--folder", help="where the job keeps the files and tables that it writes"
    )
    run_parser.add_argument(
        "--report", help="store the report here as Parquet, instead of showing it"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _transfer(options: argparse.Namespace) -> int:
    spark = _get_spark_session("transfer")
    result = transfer(
        spark,
        options.src_url,
        options.dst_url,
        concat=options.concat,
        chunk_mb=options.chunk_mb,
        block_mb=options.block_mb,
        mounts={
            prefix: qualify_path(spark, folder) for prefix, folder in options.mount
        },
        wildcards=options.wildcards,
        digest=options.digest,
        dry_run=options.dry_run,
    )
    print(json.dumps(result.asDict()))
    return 0 if result.status in ("done", "ready") else 1


def _run_job(options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    if options.folder and "folder" not in inspect.signature(job).parameters:
        options.refuse(f"{options.job} takes no --folder")
    job_kwargs = {"folder": options.folder} if options.folder else {}
    report = job(_get_spark_session(options.job), options.data_dir, **job_kwargs)
    if options.report:
        report.write.parquet(options.report)
    else:
        report.show(truncate=False)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}")
    return 0


def _get_spark_session(job_name: str) -> SparkSession:
    return create_session_builder(f"partflow {job_name}").getOrCreate()
