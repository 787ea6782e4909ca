"""Fetching clip bytes on the executors, with a cache that makes reruns free.

The fetch log is a table (one row per attempt). A fetch run lists the links that still
need bytes (an anti-join against successful log rows), fetches them in ``mapInPandas``
tasks whose number bounds the concurrency, and appends the attempts to the log before
anything reads them, so task retries and lazy re-evaluation never fetch twice downstream.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.media import fetch_succeeded
from clipframe.functions.urls import DEFAULT_SHARE_HOST, resolve_error, resolved_url
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read

LOG_SCHEMA = ("audio_url string, path string, content binary, http_status int, error string, "
              "fetched_at timestamp_ntz")
# Seconds before an HTTP request is abandoned.
DEFAULT_TIMEOUT_S = 60

# A fetcher maps a direct link to (http status or None, bytes or None, error or None).
Fetcher = Callable[[str], tuple]


def http_fetcher(timeout: float = DEFAULT_TIMEOUT_S) -> Fetcher:
    """Plain HTTP(S)/file fetcher. Only a complete 2xx body with bytes is a success."""
    def fetch(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", 200)
                body = resp.read()
                declared = resp.headers.get("Content-Length") if hasattr(resp, "headers") else None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code} {exc.reason}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
        if declared is not None and declared.isdigit() and int(declared) != len(body):
            return status, None, f"truncated: {len(body)} of {declared} bytes"
        if status is not None and not 200 <= status <= 299:
            return status, None, f"HTTP {status}"
        if not body:
            return status, None, "empty response"
        return status, body, None
    return fetch


def cache_path(url: str) -> str:
    """Cache file name keyed on the link itself, so editing a manifest never pairs a label
    with another clip's audio."""
    return f"audio/{hashlib.sha1(url.encode('utf-8')).hexdigest()}.wav"


def fetch_plan(manifest: DataFrame, media: DataFrame, host: str = DEFAULT_SHARE_HOST) -> DataFrame:
    """Links without a successful fetch, with their direct link and why they are listed."""
    urls = manifest.select("audio_url").distinct()
    ok = media.filter(fetch_succeeded(media.columns)).select("audio_url").distinct()
    tried = media.select("audio_url").distinct().withColumn("__tried", F.lit(True))
    todo = urls.join(ok, "audio_url", "left_anti").join(tried, "audio_url", "left")
    reason = (F.when(resolved_url("audio_url", host).isNull(), "unsupported link")
              .when(F.col("__tried"), "failed before").otherwise("never fetched"))
    return todo.select("audio_url", resolved_url("audio_url", host).alias("resolved_url"),
                       reason.alias("reason"))


def fetch_links(plan: DataFrame, fetcher_factory: Callable[[], Fetcher] = http_fetcher,
                tasks: int | None = None, host: str = DEFAULT_SHARE_HOST) -> DataFrame:
    """One log row per planned link. Unsupported share links fail without a request.

    ``tasks`` bounds how many fetches run at once (default: the cluster's parallelism);
    links are hashed over the tasks so the load is even."""
    tasks = tasks or plan.sparkSession.sparkContext.defaultParallelism
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for pdf in it:
            rows = []
            for url, direct, err in zip(pdf["audio_url"], pdf["resolved_url"], pdf["resolve_error"]):
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                if direct is None:
                    rows.append((url, None, None, None, err or "unsupported link", now))
                    continue
                status, body, error = fetch(direct)
                rows.append((url, cache_path(url) if body is not None else None, body,
                             status, error, now))
            yield pd.DataFrame(rows, columns=["audio_url", "path", "content", "http_status", "error",
                                              "fetched_at"]).astype({"http_status": "Int32"})
    todo = plan.select("audio_url", "resolved_url", resolve_error("audio_url", host).alias("resolve_error"))
    return todo.repartition(tasks, "audio_url").mapInPandas(run, LOG_SCHEMA)


def fetch_media(spark: SparkSession, manifest: DataFrame, media_log: DataFrame, log_path: str,
                fetcher_factory: Callable[[], Fetcher] = http_fetcher, tasks: int | None = None,
                host: str = DEFAULT_SHARE_HOST, resume: bool = True, wave_links: int = 50_000) -> DataFrame:
    """Fetch what is still missing, append the attempts to the log at ``log_path`` and
    return the whole log. Attempts stored by earlier runs count as cache, so a second
    run (or a run resumed after a stop) fetches only links still listed; ``resume=False``
    says the log folder is new.

    Links are fetched in waves of about ``wave_links``, and each wave is committed to the log
    before the next begins: a run that stops half-way loses at most one wave."""
    cols = ["audio_url", "path", "content", "http_status", "error", "fetched_at"]
    known = media_log.select(*cols)
    if resume:
        try:
            known = known.unionByName(spark.read.parquet(log_path).select(*cols))
        except AnalysisException:
            pass
    plan = write_and_read(spark, fetch_plan(manifest, known, host), scratch_path(spark, "fetch-plan"))
    waves = max(1, -(-plan.count() // wave_links))
    for wave in range(waves):
        links = plan.where(F.pmod(F.xxhash64("audio_url"), F.lit(waves)) == wave)
        fetch_links(links, fetcher_factory, tasks, host).write.mode("append").parquet(log_path)
    return media_log.select(*cols).unionByName(spark.read.parquet(log_path).select(*cols))


def read_media_files(spark: SparkSession, folder: str, pattern: str = "*.[wW][aA][vV]") -> DataFrame:
    """A folder of clip files as media rows: ``file`` links, cache-style paths and bytes.

    The glob is case-insensitive by construction (``.wav`` and ``.WAV``); empty files are
    kept as rows (their bytes are empty, so they never count as a successful fetch)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(folder))
    return files.select(F.col("path").alias("audio_url"), F.col("path"), "content",
                        F.lit(None).cast("int").alias("http_status"),
                        F.lit(None).cast("string").alias("error"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"))
