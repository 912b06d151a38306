"""Command line for the batch jobs.

    spark-submit --py-files calltone.zip -m calltone dashboard --input IN --output OUT
    python -m calltone measures --dashboard OUT --output MEASURES [--symbols AB CD] [--years 2024] [--quarters 1 2] [--sections Q&A]
    python -m calltone v1 --input IN --output OUT
    python -m calltone score --input IN --output OUT
    python -m calltone publish --input IN --output FILES
    python -m calltone train-labels --input IN --output MODEL
    python -m calltone live --transcripts ARRIVING --labels ARRIVING --resources IN --output OUT --checkpoint CKPT
    python -m calltone blocks-stream --source ARRIVING --resources IN --output BLOCKS --checkpoint CKPT
"""

import argparse
import sys

from pyspark.sql import SparkSession


# Session settings the jobs want unless the submitter chose otherwise: transcript payloads are
# large, so Arrow batches to the payload parser stay small.
JOB_DEFAULTS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="calltone")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("dashboard", help="transcripts and labels -> blocks, scored blocks, dashboard tables")
    d.add_argument("--input", required=True)
    d.add_argument("--output", required=True)
    v = sub.add_parser("v1", help="transcripts and labels -> first-version role and call tables")
    v.add_argument("--input", required=True)
    v.add_argument("--output", required=True)
    for name, text in (("score", "transcripts alone -> blocks, scored by both models, and dashboard tables"),
                       ("publish", "transcripts and labels -> the two CSV files of the reporting tool, replaced together"),
                       ("train-labels", "landed labels -> a label model, its accuracy and labels for missed blocks")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    live = sub.add_parser("live", help="arriving transcripts and labels -> current dashboard tables")
    for option in ("--transcripts", "--labels", "--resources", "--output", "--checkpoint"):
        live.add_argument(option, required=True)
    live.add_argument("--max-files", type=int, default=25)
    m = sub.add_parser("measures", help="stored dashboard tables -> every dashboard measure")
    m.add_argument("--dashboard", required=True)
    m.add_argument("--output", required=True)
    for option, kind in (("--symbols", str), ("--years", int), ("--quarters", int), ("--sections", str)):
        m.add_argument(option, nargs="*", type=kind, default=[])
    b = sub.add_parser("blocks-stream", help="arriving transcript files -> appended speaker blocks")
    b.add_argument("--source", required=True)
    b.add_argument("--resources", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--checkpoint", required=True)
    b.add_argument("--max-files", type=int, default=25)
    args = parser.parse_args(argv)

    from calltone.plans import jobs
    from calltone.plans.stages import Stages
    from calltone.streaming import incremental, live_dashboard

    spark = SparkSession.builder.appName(f"calltone-{args.command}").getOrCreate()
    for key, value in JOB_DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    if args.command == "dashboard":
        jobs.refresh_dashboard_tables(spark, args.input, args.output)
    elif args.command == "v1":
        jobs.refresh_v1_tables(spark, args.input, args.output)
    elif args.command == "score":
        jobs.score_and_refresh_dashboard(spark, args.input, args.output)
    elif args.command == "publish":
        jobs.publish_dashboard_files(spark, args.input, args.output)
    elif args.command == "train-labels":
        jobs.train_label_model(spark, args.input, args.output)
    elif args.command == "live":
        stages = Stages.from_folder(spark, args.resources, with_labels=False)
        live_dashboard.live_dashboard_tables(spark, (args.transcripts, None), (args.labels, None), args.output,
                                             args.checkpoint, stages.vocabulary, stages.lexicon, args.max_files)
    elif args.command == "measures":
        jobs.refresh_dashboard_measures(spark, args.dashboard, args.output, args.symbols, args.years, args.quarters,
                                        args.sections)
    else:
        vocab = Stages.from_folder(spark, args.resources, with_labels=False).vocabulary
        incremental.incremental_speaker_blocks(spark, args.source, args.output, args.checkpoint, vocab,
                                               max_files=args.max_files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
