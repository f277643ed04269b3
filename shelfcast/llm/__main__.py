"""Run one corpus operator from the command line, with its production settings."""

import argparse
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.llm.documents import read_documents
from shelfcast.llm.token_store import write_token_store
from shelfcast.llm.tokenizer import Vocabulary
from shelfcast.session import build_session

TABLES = {
    "quality-scores": queries.quality_scores,
    "quality-rules": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "fingerprints": queries.fingerprints,
    "near-duplicates": queries.near_duplicate_groups,
    "repeats": queries.repeated_bytes,
    "mix": queries.mixed_documents,
    "token-counts": queries.token_counts,
    "pack": queries.packed_sequences,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply the named operator to a corpus folder, and write the result to a new folder."""
    parser = argparse.ArgumentParser(prog="shelfcast.llm", description=main.__doc__)
    parser.add_argument("operator", choices=[*TABLES, "token-store"])
    parser.add_argument(
        "--corpus", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder to write")
    args = parser.parse_args(arguments)
    spark = build_session()
    if args.operator in TABLES:
        TABLES[args.operator](spark, args.corpus).write.parquet(args.output)
    else:
        docs = read_documents(spark, args.corpus)
        write_token_store(docs, args.output, Vocabulary.load(), queries.END_ID)


if __name__ == "__main__":
    main()
