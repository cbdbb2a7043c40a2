"""Command line: ``python -m patronage.llm JOB INPUT [--output FOLDER] [--set NAME=VALUE ...]``."""

from patronage import cli
from patronage.llm import queries

raise SystemExit(cli.main(available=cli.discover_jobs(queries)))
