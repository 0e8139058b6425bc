"""Tests for the corpus operator CLI."""

import numpy as np
import pytest

from adtrove import cli
from adtrove.llm import commands
from adtrove.llm.token_counts import TokenRollup
from tests.llm.corpus import documents
from tests.support.tables import to_row_multiset


@pytest.fixture
def run(spark):
    return lambda command: cli.run(
        spark, commands.build_parser().parse_args(command.split())
    )


def test_updates_token_totals_and_packs_revised_document(spark, run, tmp_path):
    for name, text in (("old", "one two three"), ("new", "one two")):
        documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/{name}")
    commit_command = f"commit-token-counts --rollup-path {tmp_path}/totals"
    run(f"{commit_command} --batch-id 1 --added-path {tmp_path}/old")
    run(
        f"{commit_command} --batch-id 2 --added-path {tmp_path}/new --removed-path {tmp_path}/old"
    )
    assert to_row_multiset(
        TokenRollup(spark, f"{tmp_path}/totals")
        .totals()
        .select("n_documents", "n_tokens")
    ) == to_row_multiset([(1, 2)])

    run(
        f"pack-documents --documents-path {tmp_path}/new --end-id 7 --output {tmp_path}/sequences"
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert np.frombuffer(sequence.tokens, "<u4").tolist()[2:] == [7]
