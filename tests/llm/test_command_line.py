"""Tests that a training job can read the CLI output without Spark."""

import numpy as np
import pyarrow.parquet as pq

from shelfcast.llm.__main__ import main
from shelfcast.llm.token_store import TokenStore
from tests.llm.brute_force import token_ids
from tests.llm.support import documents


def test_writes_sequences_fingerprints_and_token_store(spark, tmp_path):
    documents(spark, [(7, "Hello world")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for operator in ("pack", "fingerprints", "token-store"):
        main(
            [operator, "--corpus", str(tmp_path), "--output", str(tmp_path / operator)]
        )

    expected_ids = [*token_ids("Hello world"), 2]
    (sequence,) = pq.read_table(tmp_path / "pack").to_pylist()
    assert np.frombuffer(sequence["ids"], "<u2").tolist() == expected_ids
    assert pq.read_table(tmp_path / "fingerprints")["position"].to_pylist() == [0]
    assert (
        TokenStore.open(str(tmp_path / "token-store")).get(7).tolist() == expected_ids
    )
