"""Outputs that exist already: folders from elsewhere, half-finished writes, new processes."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from clipframe.operators.metrics import approx_roc_auc
from clipframe.functions import dsp
from clipframe.operators.curves import score_bucket
from clipframe.plans.evaluation import write_predictions
from clipframe.session import save
from clipframe.sources.manifest import read_clip_table, read_manifest_csv, write_clip_table
from clipframe.sources.predictions import read_predictions_csv
from tests.conftest import local_scratch
from tests.wavs import wav_bytes


def test_a_foreign_folder_survives_a_retry(spark):
    path = local_scratch(spark) + "/kept"
    spark.range(3).write.parquet(path)
    for _ in range(2):
        with pytest.raises(Exception, match="(?i)already exists"):
            save(spark.range(5).write, path)
    assert spark.read.parquet(path).count() == 3


def test_own_output_is_replaced(spark):
    path = local_scratch(spark) + "/own"
    for n in (3, 5):
        save(spark.range(n).write, path)
    assert spark.read.parquet(path).count() == 5


def test_a_half_written_version_blocks_no_later_one(spark):
    path = local_scratch(spark) + "/clips"
    write_clip_table(spark, spark.range(2), path)
    os.makedirs(f"{path}/version=1/attempt=0/_temporary")
    assert write_clip_table(spark, spark.range(4), path).count() == 4
    assert read_clip_table(spark, path).count() == 4


def test_another_process_replaces_predictions(spark, small_dir):
    out = local_scratch(spark) + "/predictions"
    code = ("import sys; from clipframe.session import build_session; from clipframe.plans import evaluation as e; "
            "e.write_predictions(build_session('local[2]', shuffle_partitions=2), sys.argv[1], out_path=sys.argv[2])")
    subprocess.run([sys.executable, "-c", code, small_dir, out], check=True, capture_output=True,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert read_predictions_csv(spark, out).count()
    assert write_predictions(spark, small_dir, run_id=-1, out_path=out).count() == 0 == read_predictions_csv(spark, out).count()
    foreign = local_scratch(spark)
    open(f"{foreign}/mine", "w").close()
    for _ in range(2):
        with pytest.raises(FileExistsError):
            write_predictions(spark, small_dir, out_path=foreign)
    assert os.listdir(foreign) == ["mine"]


@pytest.mark.parametrize("share", [1e-3, 1e-9])
def test_crowded_scores_share_no_bucket(spark, share):
    """Nearly all of a run's scores within ``share`` of one: no bucket gets more than a hundredth of them."""
    scores = spark.range(100_000).select((1 - F.rand(1) * share).alias("s")).union(spark.range(1).select(F.lit(0.0)))
    rows = scores.distinct().select("s", score_bucket(F.col("s"), F.lit(0.0), F.lit(1.0)).alias("bucket"))
    n = rows.count()
    assert rows.groupBy("bucket").count().agg({"count": "max"}).first()[0] < n / 100
    order = [r.bucket for r in rows.orderBy("s").collect()]
    assert order == sorted(order)


@pytest.mark.parametrize("job", ["stream_request_triage", "stream_score_requests"])
def test_a_second_process_continues_a_stream(spark, small_dir, job):
    out = local_scratch(spark) + "/stream"
    code = ("import sys; from clipframe.session import build_session; from clipframe.streaming import jobs; "
            "s = build_session('local[2]', shuffle_partitions=2); "
            f"print('ROWS', jobs.{job}(s, sys.argv[1], sys.argv[2]).count())")
    found = [subprocess.run([sys.executable, "-c", code, small_dir, out], capture_output=True, text=True,
                            env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout.split()[-2:]
             for _ in range(2)]
    assert found[0][0] == "ROWS" and found[0] == found[1]


def test_manifest_files_are_read_by_name(spark):
    folder = local_scratch(spark)
    # invented deliveries: other column order, an extra column, doubled quotes, a line break
    with open(f"{folder}/a.csv", "w") as f:
        f.write('dp_id,audio_url,nativity_status,language\n1,u1,"say ""yes""",Hindi_IN\n')
    with open(f"{folder}/b.csv", "w") as f:
        f.write('language,note,nativity_status,audio_url\nTamil_IN,x,"na\ntive",u2\n')
    rows = {r["audio_url"]: (r["nativity_status"], r["language"]) for r in read_manifest_csv(spark, folder).collect()}
    assert rows == {"u1": ('say "yes"', "Hindi_IN"), "u2": ("na\ntive", "Tamil_IN")}


def test_format_is_judged_before_length():
    clip = bytearray(wav_bytes([0.0] * 100))
    with pytest.raises(dsp.DecodeError, match="truncated"):
        dsp.parse_wav(bytes(clip[:-10]))
    clip[34:36] = (8).to_bytes(2, "little")  # bits per sample
    with pytest.raises(dsp.DecodeError, match="unsupported format"):
        dsp.parse_wav(bytes(clip[:-10]))


@pytest.mark.parametrize("low, high", [(0.999980, 0.999999), (1e-9, 2e-9)])
def test_approximate_auc_of_crowded_scores(spark, low, high):
    step = (high - low) / 400
    rows = [(1, low + i * step, int(i >= 200)) for i in range(400)]
    df = spark.createDataFrame(rows, "run_id INT, score DOUBLE, label INT")
    auc = approx_roc_auc(df, ["run_id"], "score", "label").first()["auc"]
    assert abs(auc - 1.0) <= 0.005
    rare = df.where((F.col("label") == 0) | (F.col("score") >= low + 398 * step))
    assert abs(approx_roc_auc(rare, ["run_id"], "score", "label").first()["auc"] - 1.0) <= 0.005
