"""Command-line interface: ``python -m hireloom.llm JOB --data-dir FOLDER --save FOLDER``."""

from collections.abc import Sequence

from hireloom import cli
from hireloom.catalog import discover_jobs
from hireloom.llm import jobs

_OPTIONS = {
    "tokenizer": {
        "help": "the tokenizer's file (default: the usual one in $TOKENIZER_DIR)"
    },
    "manifest_dir": {
        "required": True,
        "help": "folder to which the manifest was written",
    },
    "root": {"help": "the published root in hexadecimal (default: the manifest's own)"},
    "trie_bytes": {
        "type": int,
        "help": "memory for each task's trie; more means fewer tasks",
    },
    "count_links": {
        "action": "store_true",
        "help": "also count each document's links (slower)",
    },
    "words": {"type": int, "help": "words in a shingle"},
    "threshold": {
        "type": float,
        "help": "the Jaccard similarity from which documents link",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    description = "Preparing text corpora for language-model training."
    cli.run(
        cli.build_parser("hireloom.llm", description, discover_jobs(jobs), _OPTIONS),
        argv,
    )


if __name__ == "__main__":
    main()
