import os
import tempfile

from homescope import __main__ as cli


def test_lists_every_job():
    names = cli.job_names()
    assert "recommend_zip_batch" in names and "listing_upsert" in names
    assert len(names) >= 66


def test_runs_a_job_to_a_new_folder(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert cli.main(["metro_options", sf_small, "--out", out, "--master", "local[2]"]) == 0
    assert any(n.endswith(".parquet") for n in os.listdir(out))
