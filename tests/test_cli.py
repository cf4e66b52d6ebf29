"""The command-line runner."""

import os

from kaiji.__main__ import main


def test_runner_writes_a_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "voting")
    assert main(["voting_rights", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
